"""Predefined queries: each takes a SparkSession and a dataset directory and returns a DataFrame.

The dataset is never modified. Queries that demonstrate a job run it on a working copy in the scratch directory.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, and the tests compare their results.
"""
