"""Named queries over a data directory. Each is a function that takes `(spark, data_dir)` and returns a DataFrame.

Queries that publish files write to a new directory under the cluster's shared directory. Queries expressible
in SQL have an independent reference implementation in `<query>.sql` in the same package; see `definitions`.
"""
