"""Physical plans: lookups broadcast, filters and columns pushed to the scan,
no Python in native jobs."""

import contextlib
import io

from faresight.corpus import text
from faresight.plans import analytics


def plan_of(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_year_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(analytics.yearly_fare_total_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,fare_amount:double>" in plan


def test_corpus_jobs_stay_in_the_jvm(spark, sf001):
    for job in (text.corpus_counts_job, text.clean_corpus_job, text.chunk_documents_job, text.longest_lines_job):
        plan = plan_of(job(spark, sf001))
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_ranks_do_not_use_a_global_window(spark, sf001):
    plan = plan_of(analytics.trip_amount_ranks_job(spark, sf001))
    assert "SinglePartition" not in plan
