"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains the datasets defined in ``chandlery.sources.datasets``. Queries that
write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from
it. Inputs are never modified.

Each module has a ``_sql`` counterpart that computes the same results in plain DuckDB SQL. It is an
independent reference implementation of each query, and the tests compare the two.
"""
