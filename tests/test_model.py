from __future__ import annotations

import math
from dataclasses import replace

import pyarrow as pa
import pytest

from tests.support import at_hour
from wearcast.ml.early_stopping import find_stopping_point
from wearcast.operators import metrics
from wearcast.plans.features import build_labelled_table
from wearcast.session import materialize, create_small_dataframe
from wearcast.sources.settings import MONTHLY_FOLDS

EXAMPLE_SCHEMA = "machineid long, datetime timestamp_ntz, x double, flat long, model string, failure string"


def make_examples(spark, label_fn, num_rows=300):
    """Build rows labelled by ``label_fn(x)``, x in 0..9; ``flat`` is constant, ``model`` is noise."""
    models = ["m.1", "", None]
    rows = [
        (i % 7, at_hour(i), float(i % 10), 1, models[i % 3], label_fn(i % 10))
        for i in range(num_rows)
    ]
    return create_small_dataframe(spark, rows, EXAMPLE_SCHEMA)


def by_x(x):
    return {0: "comp1", 8: "", 9: "kühler"}.get(x, "none")


@pytest.fixture(scope="module")
def train(spark):
    return make_examples(spark, by_x)


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([5, 4, 3], (3, 3)),
        ([5, 4, 4, 4, 1], (2, 4)),
        ([5, 6, 4, 9], (3, 4)),
        ([1], (1, 1)),
    ],
)
def test_find_stopping_point(losses, expected):
    assert find_stopping_point(losses, patience=2) == expected
