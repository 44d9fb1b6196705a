"""Jobs for a card issuer's data lake, built on the rest of the library.

Each job takes a SparkSession and a directory of Parquet source tables, and returns its result.
Jobs that write data use an isolated lake; see `workspace`. Where a result can be expressed in SQL,
a `*_SQL` constant next to the job holds the equivalent DuckDB query, and the tests compare the two.
"""
