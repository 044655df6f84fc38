"""Predefined queries, each taking a SparkSession and a folder of Parquet tables.

The input folder is read-only. Queries that write, stream or publish use a new store under the
session's shared folder, and read their result back from it.

Where a result can be expressed in SQL, a constant next to the query holds a brute-force DuckDB
reference implementation. The tests compare the two.
"""
