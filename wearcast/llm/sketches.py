"""Fingerprint documents with invertible Bloom lookup tables of their paragraphs.

The 64-bit digest of each distinct paragraph is added to three cells. Subtracting the sketches of
two versions cancels their shared paragraphs. The difference is decoded by peeling: recover the
digest from a pure cell (one holding a single digest), remove it from its cells, and repeat
(Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?", 2011). The required cell count
scales with the size of the difference, not with document size.

A paragraph is a non-blank line with leading and trailing ASCII whitespace stripped. Its digest
matches Spark's ``xxhash64``. Paragraph order and duplicates are ignored.
"""

from __future__ import annotations

import base64
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from xxhash import xxh64_intdigest

from wearcast.functions.values import column
from wearcast.llm.batches import make_batch_udf, sanitize_text

# Decodes about a dozen differing paragraphs and produces a 512-character fingerprint.
DEFAULT_CELLS = 24

_CELLS_PER_DIGEST = 3
_DIGEST_SEED = 42
_COUNT_MASK = np.uint64(2**32 - 1)
_DIFFERENCE_SCHEMA = "removed array<long>, added array<long>, likeness double"
_DIFFERENCE_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.int64()),
        "added": pa.list_(pa.int64()),
        "likeness": pa.float64(),
    }
)

Difference = tuple[list[int], list[int], float]


def fingerprint_documents(
    docs: DataFrame,
    *,
    cells: int = DEFAULT_CELLS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (the Base64-encoded sketch) for each row.

    Identical texts have identical fingerprints. Null, empty and blank texts get the empty sketch.
    Rows with null or duplicate ids are processed normally, and empty input returns no rows.
    """
    fingerprint_udf = make_batch_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, _validate_cell_count(cells)),
        "string",
    )
    fingerprint = fingerprint_udf(sanitize_text(text_col)).alias("fingerprint")
    return docs.select(column(id_col).alias("doc_id"), fingerprint)


def compare_versions(
    spark: SparkSession, old_col: str, new_col: str, cells: int = DEFAULT_CELLS
) -> Column:
    """Return a struct with the paragraph diff of two text columns, treating null as empty.

    ``old_fingerprint`` and ``new_fingerprint`` match the output of :func:`fingerprint_documents`.
    ``removed`` and ``added`` are the sorted digests of the paragraphs unique to each version.
    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    If decoding fails, both sketches are rebuilt with twice as many cells until it succeeds;
    the ``cells`` field reports the final cell count.
    """
    result_type = f"old_fingerprint string, new_fingerprint string, cells int, {_DIFFERENCE_SCHEMA}"
    compare_udf = make_batch_udf(
        spark, partial(_compare_texts, _validate_cell_count(cells)), result_type
    )
    return compare_udf(sanitize_text(old_col), sanitize_text(new_col))


def compare_fingerprints(
    spark: SparkSession, old_col: str, new_col: str, cells: int = DEFAULT_CELLS
) -> Column:
    """Compute ``removed``, ``added`` and ``likeness`` using only two stored fingerprints.

    The struct is null if the difference is too large for ``cells``; use :func:`compare_versions`
    for those rows. A null fingerprint is treated as the fingerprint of an empty text.
    """
    compare_udf = make_batch_udf(
        spark, partial(_compare_stored, _validate_cell_count(cells)), _DIFFERENCE_SCHEMA
    )
    empty = lit(_compute_fingerprints(cells, pa.array([""]))[0].as_py())
    return compare_udf(
        coalesce(column(old_col), empty), coalesce(column(new_col), empty)
    )


def _validate_cell_count(cells: int) -> int:
    if cells < 1 or cells % _CELLS_PER_DIGEST:
        raise ValueError(f"cells must be a positive multiple of {_CELLS_PER_DIGEST}")
    return cells


def _compute_fingerprints(cells: int, texts: pa.Array) -> pa.StringArray:
    return _to_base64(_build_sketches(_paragraph_digests(texts), cells))


def _compare_stored(cells: int, old: pa.Array, new: pa.Array) -> pa.StructArray:
    return pa.array(
        _decode_differences(_from_base64(old, cells), _from_base64(new, cells)),
        _DIFFERENCE_TYPE,
    )


def _compare_texts(
    cells: int, old_texts: pa.Array, new_texts: pa.Array
) -> pa.StructArray:
    version_digests = _paragraph_digests(old_texts), _paragraph_digests(new_texts)
    old, new = (_build_sketches(digests, cells) for digests in version_digests)
    differences = _decode_differences(old, new)
    cells_used = np.full(len(differences), cells, np.int32)
    while failed_rows := [
        row for row, difference in enumerate(differences) if difference is None
    ]:
        cells_used[failed_rows] = cells = 2 * cells
        retry_sketches = (
            _build_sketches([digests[row] for row in failed_rows], cells)
            for digests in version_digests
        )
        for row, difference in zip(failed_rows, _decode_differences(*retry_sketches)):
            differences[row] = difference
    return pa.StructArray.from_arrays(
        [
            _to_base64(old),
            _to_base64(new),
            cells_used,
            *pa.array(differences, _DIFFERENCE_TYPE).flatten(),
        ],
        ["old_fingerprint", "new_fingerprint", "cells", *_DIFFERENCE_TYPE.names],
    )


def _paragraph_digests(texts: pa.Array) -> list[set[int]]:
    return [
        {
            xxh64_intdigest(line, _DIGEST_SEED)
            for line in map(bytes.strip, lines)
            if line
        }
        for lines in map(bytes.splitlines, texts.cast(pa.binary()).to_pylist())
    ]


def _build_sketches(digest_sets: list[set[int]], cells: int) -> np.ndarray:
    """Build one sketch per set. Each cell sums its digests and their packed checksums and counts."""
    sketches = np.zeros((len(digest_sets), cells, 2), np.uint64)
    rows = np.repeat(
        np.arange(len(digest_sets)), [len(digests) for digests in digest_sets]
    )
    _update_sketches(
        sketches,
        rows,
        np.array([digest for digests in digest_sets for digest in digests], np.uint64),
    )
    return sketches


def _update_sketches(
    sketches: np.ndarray,
    rows: np.ndarray,
    digests: np.ndarray,
    operation: np.ufunc = np.add,
) -> None:
    """Add or subtract each digest in one cell per subtable of its row's sketch, in place."""
    subtable_size = sketches.shape[1] // _CELLS_PER_DIGEST
    entries = np.column_stack([digests, _pack_checksum_and_count(digests)])
    for subtable in range(_CELLS_PER_DIGEST):
        cell_indices = subtable * subtable_size + (
            _splitmix64(digests, subtable + 1) % np.uint64(subtable_size)
        ).astype(np.intp)
        operation.at(sketches, (rows, cell_indices), entries)


def _pack_checksum_and_count(digests: np.ndarray) -> np.ndarray:
    """Pack a checksum (high 32 bits) and a count of 1 (low 32 bits), so one sum tracks both."""
    return _splitmix64(digests, 0) << np.uint64(32) | np.uint64(1)


def _splitmix64(values: np.ndarray, stream: int) -> np.ndarray:
    """Hash values with SplitMix64, using its published constants."""
    mixed = values + np.uint64((stream + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)


def _decode_differences(old: np.ndarray, new: np.ndarray) -> list[Difference | None]:
    """Subtract and peel a batch of sketch pairs, returning None for pairs that fail to decode."""
    residual = old - new
    removed = [[] for _ in residual]
    added = [[] for _ in residual]
    active_rows = np.arange(len(residual))
    # Each pass permanently clears a cell, so only a checksum collision could need more passes.
    for _ in range(residual.shape[1]):
        active_rows = np.union1d(
            _peel(residual, active_rows, removed, 1),
            _peel(residual, active_rows, added, -1),
        )
        if not len(active_rows):
            break

    old_sizes = (old[..., 1] & _COUNT_MASK).sum(axis=1) // _CELLS_PER_DIGEST
    differences = []
    for failed, size, row_removed, row_added in zip(
        residual.any(axis=(1, 2)), old_sizes.tolist(), removed, added
    ):
        similarity = (
            (size - len(row_removed)) / (size + len(row_added))
            if size or row_added
            else 1.0
        )
        differences.append(
            None if failed else (sorted(row_removed), sorted(row_added), similarity)
        )
    return differences


def _peel(
    residual: np.ndarray, active_rows: np.ndarray, decoded: list[list[int]], sign: int
) -> np.ndarray:
    """Move digests from pure cells with the given sign to ``decoded`` and return their row indices."""
    cells = residual[active_rows] if sign > 0 else -residual[active_rows]
    is_pure = cells[..., 1] == _pack_checksum_and_count(cells[..., 0])
    signed_digests = cells[is_pure][:, 0].astype(np.int64)
    rows, digests = np.unique(
        [active_rows[np.nonzero(is_pure)[0]], signed_digests], axis=1
    )
    _update_sketches(
        residual, rows, digests.astype(np.uint64), np.subtract if sign > 0 else np.add
    )
    for row, digest in zip(rows.tolist(), digests.tolist()):
        decoded[row].append(digest)
    return rows


def _to_base64(sketches: np.ndarray) -> pa.StringArray:
    return pa.array(
        [base64.b64encode(sketch) for sketch in sketches.astype("<u8")], pa.string()
    )


def _from_base64(fingerprints: pa.Array, cells: int) -> np.ndarray:
    sketches = [
        np.frombuffer(base64.b64decode(encoded), "<u8")
        for encoded in fingerprints.to_pylist()
    ]
    return np.stack(sketches).reshape(len(sketches), cells, 2)
