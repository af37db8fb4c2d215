"""Named queries over a dataset directory. Each is a function of `(spark, data_dir)`.

Queries that wrap a file-writing job run it against the scratch directory and return its output.
Where a query can be expressed in SQL, the equivalent statement follows it as `<NAME>_SQL`.
"""
