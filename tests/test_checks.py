import pytest
from faresight.plans import checks
from faresight.plans.sql import reference_sql

from oracle import assert_same_rows, duckdb_rows

CASES = {
    "trip_rule_violations": checks.trip_rule_violations_job,
    "orphan_location_check": checks.orphan_location_check_job,
    "duplicate_trip_keys_check": checks.duplicate_trip_keys_check_job,
    "trips_freshness_check": checks.trips_freshness_check_job,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_check_matches_reference_sql(spark, name, folder):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = CASES[name](spark, data).collect()
    _, expected = duckdb_rows(data, reference_sql(name))
    assert_same_rows(got, expected)


def test_contract_check_passes_on_built_fact(spark, sf0001):
    rows = checks.trip_fact_contract_check_job(spark, sf0001).collect()
    assert len(rows) == 27 and all(r["ok"] for r in rows)


def test_fact_quality_report(spark, sf001):
    rows = {r["check_name"]: r for r in checks.trip_fact_quality_report_job(spark, sf001).collect()}
    assert len(rows) == 10
    assert rows["trip_id_unique"]["status"] == "pass"
    assert rows["fare_amount_non_negative"]["severity"] == "warn"
    assert rows["fare_amount_non_negative"]["failing_rows"] > 0
