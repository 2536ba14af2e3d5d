"""Batch jobs. Each takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame.

Jobs that write data accept ``store_dir``, the target warehouse. It defaults to a new
directory under ``spark.checkpoint.dir``.
"""
