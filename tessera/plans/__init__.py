"""Table jobs over the input tables of a data folder.

Each public job takes ``(spark, base_dir)`` (plus optional parameters with
defaults) and returns a lazy DataFrame. Where a job's answer can be stated as
plain SQL, the module carries that SQL as a ``*_SQL`` constant; the test
suite runs it on DuckDB over the same Parquet files and compares.
"""
