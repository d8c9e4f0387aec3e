"""Built-in jobs that run on a shop export.

Every job takes `(spark, data_dir)`, followed by job-specific keyword arguments, and returns a
DataFrame. Jobs that persist data also accept a `lake`, which defaults to a new lake in the
cluster's shared folder.

Each module has a companion `<module>_sql` with equivalent DuckDB reference queries, used only by
the tests to verify job results.
"""
