"""Manually maintained settings: cross-validation folds, quality gates and the expected schema.

Their size does not depend on the fleet, so they are collected into plain objects and used as
literals in query plans. A table exceeding ``max_rows`` raises an error and is never truncated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import datetime
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wearcast.functions.time import timestamp_ntz_literal
from wearcast.schema import TIME
from wearcast.session import collect_bounded
from wearcast.sources.tables import read_table

MAX_SETTINGS_ROWS = 1_000

Setting = TypeVar("Setting")


def next_month_start(timestamp: datetime) -> datetime:
    """Return the first day of the following month, at the same time of day."""
    years, month = divmod(timestamp.month, 12)
    return timestamp.replace(year=timestamp.year + years, month=month + 1, day=1)


@dataclass(frozen=True)
class Fold:
    """A time-based split: train on rows before ``train_end``, test on ``[test_start, test_end)``."""

    fold: int
    train_end: datetime
    test_start: datetime
    test_end: datetime

    def __post_init__(self) -> None:
        if not self.train_end <= self.test_start < self.test_end:
            raise ValueError(f"fold {self.fold} must train first and test afterwards")

    @classmethod
    def until_month_end(
        cls, fold: int, train_end: datetime, test_start: datetime
    ) -> Fold:
        """Create a fold whose test period ends at the start of the next month."""
        return cls(fold, train_end, test_start, next_month_start(test_start))

    @property
    def version(self) -> str:
        """The version name of the model trained on this fold."""
        return f"v_{self.fold}_{self.train_end:%Y%m%d}"

    def in_train(self) -> Column:
        """Return a predicate matching rows in the training set."""
        return col(TIME) < timestamp_ntz_literal(self.train_end)

    def in_test(self) -> Column:
        """Return a predicate matching rows in the test set."""
        return (col(TIME) >= timestamp_ntz_literal(self.test_start)) & (
            col(TIME) < timestamp_ntz_literal(self.test_end)
        )

    def side(self) -> Column:
        """Return each row's split: ``train``, ``test``, or null if it is in neither."""
        return when(self.in_train(), "train").when(self.in_test(), "test")


# Default folds. The one-day gap between training and test exceeds the label lookback window.
MONTHLY_FOLDS = (
    Fold.until_month_end(1, datetime(2015, 7, 31, 1), datetime(2015, 8, 1, 1)),
    Fold.until_month_end(2, datetime(2015, 8, 31, 1), datetime(2015, 9, 1, 1)),
    Fold.until_month_end(3, datetime(2015, 9, 30, 1), datetime(2015, 10, 1, 1)),
)


def get_latest_fold(folds: Sequence[Fold]) -> Fold:
    """Return the fold with the latest training cutoff, and thus the most training data."""
    if not folds:
        raise ValueError("there is no fold to train on")
    return max(folds, key=lambda fold: (fold.train_end, fold.fold))


@dataclass(frozen=True)
class Gate:
    """A lower bound on a model-level metric, or on a per-class metric if ``class_name`` is set."""

    gate_name: str
    metric: str
    class_name: str | None
    lower_bound: float


@dataclass(frozen=True)
class BusinessGate:
    """An upper bound on ``missed_share``, ``needless_share`` or ``cost_per_failure``."""

    gate_name: str
    metric: str
    upper_bound: float
    visit_cost: float | None = None
    breakdown_cost: float | None = None


@dataclass(frozen=True)
class Rule:
    """Constraints on one input column. An unset allowed list or bound is not enforced."""

    feed: str
    column_name: str
    data_type: str
    required: bool = False
    allowed: Sequence[str] | None = None
    min_value: float | None = None
    max_value: float | None = None

    def misses(self, value: Column) -> Column:
        """Return a predicate that is true when a required value is null."""
        return value.isNull() if self.required else lit(False)

    def excludes(self, value: Column) -> Column:
        """Return a predicate that is true for out-of-domain values and false for nulls."""
        out_of_domain = lit(False)
        if self.data_type == "string" and self.allowed is not None:
            out_of_domain = ~value.isin(
                [text for text in self.allowed if text is not None]
            )
        elif self.data_type in ("int", "float"):
            if _is_bound_set(self.min_value):
                out_of_domain |= value < self.min_value
            if _is_bound_set(self.max_value):
                out_of_domain |= value > self.max_value
        return value.isNotNull() & out_of_domain


def _is_bound_set(bound: float | None) -> bool:
    return bound is not None and not math.isnan(bound)


def _to_settings(
    df: DataFrame, setting_cls: type[Setting], key_columns: Sequence[str], max_rows: int
) -> list[Setting]:
    """Build one ``setting_cls`` per distinct key from the matching columns, sorted by key."""
    columns = [field.name for field in fields(setting_cls) if field.name in df.columns]
    rows = collect_bounded(
        df.select(*columns), max_rows, f"{setting_cls.__name__} rows"
    )
    by_key = {
        tuple(row[column] for column in key_columns): setting_cls(**row.asDict())
        for row in rows
    }
    return [by_key[key] for key in sorted(by_key)]


def to_rules(schema_df: DataFrame, max_rows: int = MAX_SETTINGS_ROWS) -> list[Rule]:
    """Convert a manually maintained or inferred schema table to validation rules."""
    return _to_settings(schema_df, Rule, ["feed", "column_name"], max_rows)


def read_rules(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_SETTINGS_ROWS
) -> list[Rule]:
    """Read validation rules from the ``stored_schema`` table in ``data_dir``."""
    return to_rules(read_table(spark, data_dir, "stored_schema"), max_rows)


def read_folds(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_SETTINGS_ROWS
) -> list[Fold]:
    """Read cross-validation folds from the ``cv_folds`` table in ``data_dir``."""
    return _to_settings(
        read_table(spark, data_dir, "cv_folds"), Fold, ["fold"], max_rows
    )


def read_gates(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_SETTINGS_ROWS
) -> list[Gate]:
    """Read quality gates from the ``quality_gates`` table in ``data_dir``."""
    return _to_settings(
        read_table(spark, data_dir, "quality_gates"), Gate, ["gate_name"], max_rows
    )


def read_business_gates(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_SETTINGS_ROWS
) -> list[BusinessGate]:
    """Read business gates from the ``business_gates`` table in ``data_dir``."""
    gates_df = read_table(spark, data_dir, "business_gates")
    return _to_settings(gates_df, BusinessGate, ["gate_name"], max_rows)
