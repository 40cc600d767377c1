"""tessera: table jobs on Apache Spark.

Loading CSV and Parquet data, cleaning and deriving columns, joining,
aggregating, pivoting, publishing SQL tables and views, and applying row
updates, deletes and merges to versioned Parquet tables with history,
time travel, restore and retention. Every job is a plain function that
takes DataFrames (or a session and a folder of tables) and returns a lazy
DataFrame, so Catalyst plans the whole job and nothing is pulled to the
driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
