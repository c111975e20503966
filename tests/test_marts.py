from faresight.plans import trips


def test_trip_fact_has_contract_schema_and_unique_ids(spark, sf0001):
    fact = trips.build_trip_fact_job(spark, sf0001)
    assert len(fact.columns) == 27
    assert fact.count() == fact.select("trip_id").distinct().count()
