"""Readers and writers: table folders, CSV landing areas, Parquet sinks."""
