"""Structured Streaming jobs: keyed state kept by Spark, results in Parquet."""
