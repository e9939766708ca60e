"""orderlake: a Spark-native warehouse pipeline for retail order data.

The package loads shop tables into a date-partitioned Parquet lake, cleans
mixed date spellings and currencies, sets incomplete records aside, and
publishes a daily units / revenue / remaining-stock report per product.
Every step is a composition of DataFrame operations on built-in Spark
expressions, so Catalyst plans it and the work is spread over the cluster.

Layout:
    functions/  Column builders (date parsing, currency, stamps, text).
    sources/    Readers and writers: lake, CSV lines, JDBC, catalog.
    operators/  DataFrame -> DataFrame operators (cleaning, joins, audits, ...).
    plans/      End-to-end jobs composed from operators (report, ingest, seed).
    streaming/  Structured Streaming versions of ingest, report and quarantine.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
