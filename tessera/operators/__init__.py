"""Composable DataFrame operators.

Plain functions from DataFrames to DataFrames, written with Spark's
DataFrame API so Catalyst plans them: reshaping, de-duplication, row-level
changes, versioned tables, hierarchy walks and global positions.
"""
