"""Storage for the trainer's labelled examples, partitioned by split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wearcast.sources.stored_table import StoredTable


class ExampleStore(StoredTable):
    """A stored table of examples, partitioned by the ``split`` column.

    All splits are overwritten together, so readers never see a mix of two versions. Pass
    ``schema`` to read a store that may be empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        super().__init__(spark, path, partition_by=["split"], schema=schema)

    def read_split(self, name: str) -> DataFrame:
        """Read all examples in one split, pruning the other partitions."""
        return self.read().filter(col("split") == name).drop("split")
