"""Predict component failures of a machine fleet with Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, and ``operators``
provides DataFrame transformations. ``ml`` contains the failure model, ``plans`` and ``streaming``
compose these into jobs, and ``queries`` has predefined queries over a directory of Parquet tables.
"""

__version__ = "0.1.0"
