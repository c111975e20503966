"""Write crawled pages as WARC archives, read them, and merge their capture histories.

Each archive is written in order of URL key and capture time, so what a reader
takes from it is a sorted run.  Runs are dealt out by ranges of that order, and
each task merges the pieces it gets with a loser tree.  The result is one
globally ordered history of captures.

A WARC record ends in two line breaks.  Spark's text files can use just that as
their line separator, so Spark itself writes and reads the archives, wherever
they are stored.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.tables import bounded
from faresight.session import keep, scratch_path
from faresight.sources.tables import read_table

BREAK = "\r\n"
RECORD_END = 2 * BREAK
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("archive string, page string, url string, url_key string, captured_at timestamp, record_type string, "
          "refers_to string, payload_bytes long, payload_digest string")
MERGED_ROWS = 200_000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: ten hexadecimal digits make eight base-32 digits."""
    code = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(code, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """The host's labels from the last to the first, then path and query, so
    that captures of one site sort together: ``com,example)/a?b=1``."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def write_archives(pages: DataFrame, folder: str, key: str, url: str, html: str, captured_at: Column) -> None:
    """Write one record per page to compressed archives in ``folder``.

    Of pages with equal payloads the one with the largest key is a response;
    the others are revisits that refer to it.  Rows that repeat this largest key
    are all responses.  A null payload is empty; a null URL is left out."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), payload.alias("payload"), captured_at.alias("at"),
                        payload_digest(payload.cast("binary")).alias("digest"))
    latest = keep(rows.groupBy("digest").agg(F.max("page").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"),
                  "repeated_payloads")
    rows = rows.join(bounded(latest), "digest", "left")
    again = ~F.col("page").eqNullSafe(F.coalesce("latest", "page"))
    size = F.octet_length("payload")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), size, F.lit(RECORD_END))
    field = lambda name, value: F.concat(F.lit(f"{BREAK}{name}: "), value)
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    place = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = F.concat(
        F.lit("WARC/1.1"), field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        field("WARC-Record-ID", name(F.col("page"))), field("WARC-Date", F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(field("WARC-Target-URI", place), F.lit("")), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(again, F.concat(field("WARC-Refers-To", name(F.col("latest"))), field("WARC-Profile", F.lit(IDENTICAL)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(head) + F.when(again, 0).otherwise(size)), F.lit(RECORD_END))
    (rows.sortWithinPartitions(url_key(F.col("url")), "at", "page")
     .select(F.concat(fields, head, F.when(again, "").otherwise(F.col("payload"))).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(BREAK)
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}


def _records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Put records together again from pieces between double line breaks; how
    far a record goes is up to its Content-Length alone."""
    archive, left, fields = None, bytearray(), None
    for name, piece in pieces:
        if name != archive:
            archive, left, fields = name, bytearray(), None
        left += piece + RECORD_END.encode()
        while True:
            if fields is None:
                start = len(left) - len(left.lstrip(b"\r\n"))
                end = left.find(RECORD_END.encode(), start)
                if end < 0:
                    break
                fields = _fields(bytes(left[start:end]))
                del left[:end + len(RECORD_END)]
            size = int(fields["content-length"])
            if len(left) < size:
                break
            yield archive, fields, bytes(left[:size])
            fields = None
            del left[:size]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, schema = [], pa.schema([(n, pa.string()) for n in ("archive", "page", "url")] + [
        ("captured_at", pa.timestamp("us", tz="UTC")), ("record_type", pa.string()), ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    page = lambda name: re.fullmatch("<urn:page:(.*)>", name)[1] or None
    pieces = (pair for batch in batches for pair in zip(batch["archive"].to_pylist(), batch["value"].to_pylist()))
    for archive, fields, block in _records(pieces):
        head, _, payload = block.partition(RECORD_END.encode())
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload of {fields['warc-record-id']} in {archive}")
        rows.append({"archive": archive, "page": page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
                     "captured_at": datetime.strptime(fields["warc-date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc),
                     "record_type": fields["warc-type"], "payload_digest": digest,
                     "refers_to": page(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
                     "payload_bytes": int(_fields(head)["content-length"])})
        if len(rows) == 2_000:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives, with payloads checked against their
    digests: archive, page, url, captured_at, record_type, refers_to,
    payload_bytes (of the full payload, also for revisits) and payload_digest."""
    lines = spark.read.option("lineSep", RECORD_END).text(folder).select(
        F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(_parse, RECORD.replace("url_key string, ", ""))


class LoserTree:
    """Merges sorted runs with one comparison per level for each item.

    Each inner node remembers the run that lost there; the winner's run moves on
    and is compared on its way up only with these."""

    def __init__(self, runs: list[Iterator]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._rise(run)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _rise(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # the first to arrive waits for its opponent
                self.losers[node] = run
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator:
        while self.runs and (item := self.heads[run := self.losers[0]]) is not None:
            yield item
            self.heads[run] = next(self.runs[run], None)
            self._rise(run)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge this range's pieces of runs.  A piece that isn't in order starts a
    new run, so the result is right however the pieces arrive."""
    runs, table, at = {}, [], 0
    for batch in batches:
        table.append(batch)
        order = zip(*(batch[c].to_pylist() for c in ("url_key", "captured_at", "page")))
        for archive, (url, time, page) in zip(batch["archive"].to_pylist(), order):
            item = (url, time, page is not None, page or "", at)
            own = runs.setdefault(archive, [[]])
            if own[-1] and own[-1][-1] > item:
                own.append([])
            own[-1].append(item)
            at += 1
    if table:
        places = [item[-1] for item in LoserTree([iter(run) for own in runs.values() for run in own])]
        rows = pa.Table.from_batches(table).take(pa.array(places)).combine_chunks()
        first = TaskContext.get().partitionId() << 33
        rows = rows.append_column("position", pa.array(range(first, first + len(places)), pa.int64()))
        yield from rows.to_batches(max_chunksize=10_000)


def capture_history(records: DataFrame) -> DataFrame:
    """All records in order of URL key, capture time and page, with the number
    ``position`` that grows in this order over all partitions."""
    runs = keep(records.withColumn("url_key", url_key(F.col("url"))), "capture_runs").select(
        *[part.split()[0] for part in RECORD.split(", ")])
    ranges = runs.count() // MERGED_ROWS + 1
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page").mapInArrow(_merge, f"{RECORD}, position long")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table and return what the archives hold of each page.

    Pages have no capture time; their ids grow as they are fetched, so each
    counts as a second after the last."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    folder = scratch_path(spark, "archives")
    write_archives(pages, folder, "page_id", "url", "html", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))))
    kind = pages.schema["page_id"].dataType
    return capture_history(read_archives(spark, folder)).select(
        F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url_key", "captured_at", "position")
