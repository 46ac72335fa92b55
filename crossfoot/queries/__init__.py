"""Predefined queries for the built-in configuration, each a function of `(spark, sf_dir)`.

`sf_dir` is a folder of read-only `<table>.parquet` inputs: a query that modifies a table works on
a copy in a scratch workspace. Each module has a matching `<module>_sql` that defines the expected
results in DuckDB SQL, and the tests compare the two.
"""
