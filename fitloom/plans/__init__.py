"""Job definitions, with one package per domain.

In each package, `queries` contains functions that take `(spark, sf_dir)` and read a directory of Parquet tables,
`study` contains the end-to-end job and its entry point for raw files, and `sql` contains independent
DuckDB reference queries for the results that SQL can express. Tests compare these with the Spark queries.
"""
