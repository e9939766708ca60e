"""Structured Streaming jobs: continuous ingest, quarantine, revenue and late-order flags."""
