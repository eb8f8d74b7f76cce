"""Jobs that run on a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module that computes the same results in DuckDB SQL. The SQL
is a naive reference implementation that enumerates every candidate pair, and the tests compare
the Spark jobs against it.
"""
