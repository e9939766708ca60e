"""End-to-end jobs composed from operators: the daily report, ingest, seed loading, publishing."""
