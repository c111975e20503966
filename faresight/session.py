"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state (stream checkpoints, staged table
rewrites) write below the folder the cluster names in ``spark.checkpoint.dir``.
It is read from the session; only a local session without the setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps are interpreted in UTC,
# adaptive execution re-plans joins and partition counts at runtime and splits
# skewed shuffle partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "faresight", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = (SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime settings the jobs need on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder would not
    be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="faresight-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one run of a job.

    Only the path is made up here; Spark creates the folder when it writes.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/faresight/{name}-{uuid.uuid4().hex[:12]}"


_passing: ContextVar[list | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`keep` writes inside this block when it ends,
    but for those kept with ``last``.  Only for results that no later reader needs."""
    outer = _passing.set([])
    try:
        yield
    finally:
        for path in _passing.get():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        _passing.reset(outer)


def keep(df: DataFrame, name: str, last: bool = False) -> DataFrame:
    """Write ``df`` below the shared root and return the written table.

    Cuts the lineage: readers of the result never recompute ``df``, also when
    executors are lost, and values such as generated ids are fixed.  With ``last``
    the table outlives the block of :func:`passing_tables` around it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if _passing.get() is not None and not last:
        _passing.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
