"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory holds the tables of :mod:`tidemark.sources.tables` as ``<name>.parquet``. Queries that
run a job write its output to a new directory under ``spark.checkpoint.dir``. Queries expressible in
plain SQL have a ``.sql`` file of the same name alongside them; see :mod:`.specification`.
"""
