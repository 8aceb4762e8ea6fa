"""Run a streaming query over all available data, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def process_available(
    stream: DataFrame, state_dir: str, process_batch: Callable[[DataFrame, str], object]
) -> None:
    """Call ``process_batch(batch_df, tag)`` for each micro-batch not yet checkpointed.

    An interrupted batch is replayed with the same rows and tag. Stored tables skip tags that are
    already committed, which gives exactly-once semantics.
    """
    query = (
        stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
