"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from wearcast.session import broadcast_if_small, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_VALUE = 16
_SALTS_PER_SHARE = 4


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a DataFrame of numeric, datetime and string columns is small enough to broadcast."""
    string_bytes = (
        octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    )
    row_bytes = sum(
        map(zeroifnull, string_bytes), lit(_BYTES_PER_VALUE * len(df.columns))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_lookup_table(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table that has one row per ``key``.

    Broadcasts a small lookup table and falls back to :func:`join_with_hot_keys` for a larger one.
    """
    if fits_broadcast(lookup, max_broadcast_bytes):
        return df.join(broadcast(lookup), key, "left").select(
            *_joined_columns(df, lookup)
        )
    return join_with_hot_keys(df, lookup, key)


def join_with_hot_keys(
    df: DataFrame, lookup: DataFrame, key: str, join_hint: str = "merge"
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table with one row per ``key``, using a salted shuffle join.

    Key frequencies in ``df`` are counted first. A key is hot if it has more rows than the average
    shuffle partition, so there are fewer hot keys than partitions. Only hot keys are salted, in
    proportion to their row counts, and only their ``lookup`` rows are replicated. ``join_hint``
    selects Spark's join strategy.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    rows_per_partition = df.count() // num_partitions + 1
    hot_key_counts = (
        df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > rows_per_partition)
    )
    required_salts = ceil(col("_rows") * _SALTS_PER_SHARE / rows_per_partition)
    hot_keys = broadcast_if_small(
        hot_key_counts.select(key, required_salts.alias("_salts")), num_partitions
    )

    num_salts = coalesce("_salts", lit(1))
    # Hashing in the partition id spreads duplicate rows and, unlike rand(), is stable on task retry.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(row_hash, num_salts)
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_lookup = (
        lookup.join(hot_keys, key, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    joined = salted.join(replicated_lookup.hint(join_hint), [key, "_salt"], "left")
    return joined.select(*_joined_columns(df, lookup))


def _joined_columns(df: DataFrame, lookup: DataFrame) -> list[str]:
    return list(dict.fromkeys([*df.columns, *lookup.columns]))
