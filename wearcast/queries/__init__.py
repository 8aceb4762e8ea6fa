"""Predefined queries over a data directory, using the default parameters.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or models
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
