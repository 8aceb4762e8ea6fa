"""Serving registry that tracks which logged model versions were released, and in what order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wearcast.operators.metrics import class_metrics
from wearcast.schema import VERSION
from wearcast.sources.settings import Gate
from wearcast.sources.stored_table import StoredTable
