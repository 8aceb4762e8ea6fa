"""Retrain the failure model whenever valid CSV files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from wearcast.ml.store import ModelStore
from wearcast.ml.training import Learner
from wearcast.operators.validation import file_anomalies
from wearcast.plans.arrivals import get_latest_per_machine
from wearcast.plans.refresh import LabelledStore, union_arrival_keys
from wearcast.plans.trainer import fit_and_save
from wearcast.schema import FEED_COLUMNS, VERSION, Fleet
from wearcast.session import run_concurrently, ensure_parallelism
from wearcast.sources.landing import Staging
from wearcast.sources.settings import Rule
from wearcast.sources.stored_table import StoredTable
from wearcast.streaming.batches import process_available

_LEDGER_SCHEMA = "file_id bigint, feed string, accepted boolean, rows_taken bigint, model_version string"


class Retrainer:
    """Adds files that pass validation to a fleet's training data and retrains the model.

    ``state_dir`` holds the ``refused`` files and their ``anomalies``, the ``accepted`` rows, the
    ``labelled`` table, the ``models`` and the ``ledger`` of all files. The fleet's base tables are
    neither modified nor copied, and must not change: the training inputs combine those tables
    with the accepted rows, and each batch refreshes only the affected features.
    A version with no labelled rows is recorded as untrained.
    """

    def __init__(
        self,
        fleet: Fleet,
        rules: Sequence[Rule],
        state_dir: str,
        learner: Learner = Learner(),
    ) -> None:
        self.spark = spark = fleet.telemetry.sparkSession
        self.fleet = fleet
        self.rules = rules
        self.state_dir = state_dir
        self.learner = learner
        self.anomalies = StoredTable(spark, f"{state_dir}/anomalies")
        self.refused = StoredTable(spark, f"{state_dir}/refused")
        self.accepted = Staging(spark, f"{state_dir}/accepted")
        self.labelled = LabelledStore(spark, f"{state_dir}/labelled")
        self.models = ModelStore(spark, f"{state_dir}/models")
        self.ledger = StoredTable(
            spark, f"{state_dir}/ledger", schema=StructType.fromDDL(_LEDGER_SCHEMA)
        )

    def run(self, files: DataFrame) -> DataFrame:
        """Process all available data in the ``files`` stream and return the ledger."""
        process_available(files, self.state_dir, self._take)
        return self.ledger.read()

    def training_inputs(self) -> Fleet:
        """Return the fleet's tables combined with all accepted rows, upserting ``machines`` rows."""
        combined_tables = {}
        for feed, table in self.fleet.tables().items():
            accepted_df = self.accepted.feed(feed)
            if feed == "machines":
                combined_tables[feed] = get_latest_per_machine(
                    table, accepted_df
                ).select(*table.columns)
            else:
                combined_tables[feed] = table.union(accepted_df.select(*table.columns))
        return Fleet(**combined_tables)

    def _retrain(self, tag: str, version: str) -> None:
        batch_fleet = Fleet(
            **{feed: self.accepted.feed(feed, tag) for feed in FEED_COLUMNS}
        )
        self.labelled.refresh(self.training_inputs(), union_arrival_keys(batch_fleet))
        examples = self.labelled.rows.read()
        if fit_and_save(examples, self.models, version, self.learner) is None:
            self.models.record_untrained(version)

    def _take(self, batch_df: DataFrame, tag: str) -> None:
        """Process one micro-batch. Completed steps are skipped, and the ledger is written last."""
        if tag in self.ledger.tags():
            return
        new_files = ensure_parallelism(batch_df, "file_id").join(
            self.ledger.read(), "file_id", "left_anti"
        )
        anomalies = self.anomalies.append(
            file_anomalies(new_files, self.rules), tag
        ).read_tag(tag)
        run_concurrently(
            self.spark,
            [
                partial(
                    self.refused.append,
                    new_files.join(anomalies, "file_id", "left_semi"),
                    tag,
                ),
                partial(
                    self.accepted.load,
                    new_files.join(anomalies, "file_id", "left_anti"),
                    tag,
                ),
            ],
        )

        version = f"v_{tag}"
        has_loaded_rows = col("loaded_rows") > 0
        loaded_files = self.accepted.ledger(tag)
        if (
            version not in self.models
            and not loaded_files.filter(has_loaded_rows).isEmpty()
        ):
            self._retrain(tag, version)

        accepted_entries = loaded_files.select(
            "file_id",
            "feed",
            lit(True).alias("accepted"),
            col("loaded_rows").alias("rows_taken"),
            when(has_loaded_rows, version).alias(VERSION),
        )
        rejected_entries = self.refused.read_tag(tag).select(
            "file_id", "feed", lit(False).alias("accepted"), lit(0).alias("rows_taken")
        )
        self.ledger.append(
            accepted_entries.unionByName(rejected_entries, allowMissingColumns=True),
            tag,
        )
