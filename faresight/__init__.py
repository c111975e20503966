"""faresight: trip and event analytics on Spark.

A library of DataFrame operators and jobs for taxi-trip data: staging and a
deduplicated star schema, revenue marts, idempotent and incremental table
loads, data-quality checks, event-time stream jobs over a topic of trip
messages, models trained on tables, and profiling and cleaning of text and
code corpora.  Every job is expressed with the DataFrame API so that Catalyst
plans it and the cluster runs it.
"""

__version__ = "0.1.0"
