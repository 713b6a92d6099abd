"""Named queries over a directory of the shop's tables. Each takes ``(spark, data_dir)``.

Queries that can be expressed in SQL have a DuckDB reference query in an adjacent constant, written
for clarity rather than scale. The tests compare the two results.

Queries that write files use a new directory under ``spark.checkpoint.dir``. To set the output
directory or any other parameter, call the underlying job or operator directly.
"""
