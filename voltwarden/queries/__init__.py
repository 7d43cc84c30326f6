"""Predefined queries that run the operators and jobs on a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame; any other parameters have defaults.
Queries that write data accept an `output` directory, which defaults to a new location in the
cluster's shared directory. Where a query can be expressed in plain SQL, an adjacent `<NAME>_SQL`
constant holds the DuckDB equivalent, and the tests compare the two results.
"""
