"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearcast.llm.tables import TABLE_SCHEMAS
from wearcast.session import create_small_dataframe

_SYLLABLES = "ka lo mi ren tu sha bel on ir pé do qua ves ny gö the and of".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id score predicted label chunks spans fingerprint member first root row_key copy both "
    "token_ids tokens n_tokens shard offset start bucket lane draw position findings license "
    "vector range pack host path query rule verdict block listed canonical_url count a.b _salt"
).split()


def generate_text(seed: int, words: int = 120) -> str:
    """Generate lines of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    pseudo_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in pseudo_words
    ).strip()


EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (1, generate_text(1)),
    (2, generate_text(2)),
    (2, generate_text(3)),
    (3, None),
    (4, ""),
    (5, " \t\r\n"),
    (None, generate_text(4)),
    (None, None),
    (6, "x"),
    (7, generate_text(5, words=60_000)),
    (8, "no" * 30_000),
    (-9, "Ünï 日本語 🙂\x00 ▁ end\u00a0 \u2003it's <|endoftext|>!"),
    (2**62, generate_text(1)),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
