"""Online training on incoming diagnoses, scoring forms with the current model version."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, size, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import SECONDS_PER_DAY
from riskloom.learning.learner import Learner
from riskloom.learning.network import NETWORK_SCHEMA
from riskloom.learning.options import TrainingOptions
from riskloom.learning.scoring import (
    RiskModel,
    score_with_assigned_network,
    to_examples,
)
from riskloom.learning.shards import GROUPS_PER_PAGE, Shards
from riskloom.learning.trainer import Assignment, run_pass
from riskloom.runtime import create_local_dataframe
from riskloom.screening import KEY
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.job import StreamingJob, store_changes
from riskloom.streaming.outcomes import with_current_label


class _ModelVersion(NamedTuple):
    number: int
    n_examples: int
    learner: Learner

    def to_record(self) -> dict:
        return self.learner.network.to_record() | {
            "model_version": self.number,
            "n_examples": self.n_examples,
            "state": self.learner.to_vector().tobytes(),
        }


class OnlineTraining(StreamingJob):
    """Scores each form once, then trains on it when its diagnosis is known.

    Each batch is processed in event-time periods. A period's new forms are scored first; then the
    model trains for one pass on the examples that were completed or relabelled in that period. No
    form is scored by a model that has seen its label, so the scores are free of label leakage.
    Periods smaller than a mini-batch are merged into one update. A single example cannot be
    batch-normalised, so it is deferred until another arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: RiskModel,
        options: TrainingOptions = TrainingOptions(),
        period_days: int = 7,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._preparation = model.preparation
        self._features = model.preparation.recipe.features
        self._first_learner = Learner.starting_from(
            model.network.with_inputs(self._features)
        )
        self._options = options
        self._period_seconds = period_days * SECONDS_PER_DAY

    @property
    def table(self) -> KeyedTable:
        """One row per form, with the ``model_version`` that scored it; 0 is the initial model."""
        schema = (
            "row_id bigint, received_at timestamp, model_version int, probability double, "
            "prediction int"
        )
        return self._table("scores", schema, KEY)

    @property
    def models(self) -> KeyedTable:
        """One row per model update: the network, optimizer state and cumulative example count."""
        schema = f"model_version int, n_examples bigint, state binary, {NETWORK_SCHEMA}"
        return self._table("models", schema, "model_version")

    @property
    def examples(self) -> KeyedTable:
        """One row per form, with its features and its current label."""
        schema = (
            "row_id bigint, received_at timestamp, features array<double>, "
            "reported_at timestamp, label int"
        )
        return self._table("examples", schema, KEY)

    @property
    def _progress(self) -> KeyedTable:
        """One row per batch: the final model state and the key of any deferred example (``waiting``)."""
        schema = "batch bigint, model_version int, n_examples bigint, state binary, waiting bigint"
        return self._table("progress", schema, "batch")

    def start(self, forms: DataFrame, reports: DataFrame) -> StreamingQuery:
        """Consume the form and report streams; either may lag arbitrarily far behind the other."""
        examples = to_examples(forms, self._preparation)
        joined = with_current_label(
            examples, struct("received_at", "features"), reports
        )
        received_forms = joined.dropna(subset="form").select(
            KEY, "form.*", "reported_at", "label"
        )
        return self._for_each_batch(received_forms, self._advance)

    def _advance(self, changes: DataFrame, batch_id: int) -> None:
        current = store_changes(self.examples, changes, batch_id)
        previous = self.examples.read(before=batch_id, matching=current.select(KEY))
        new_forms = current.join(previous, KEY, "anti")
        train_df = current.dropna(subset="label").join(previous, [KEY, "label"], "anti")
        version, deferred_key = self._progress_before(batch_id)
        if deferred_key is not None:
            deferred_df = self.examples.read(
                batch_id + 1,
                create_local_dataframe(self.spark, [[deferred_key]], f"{KEY} bigint"),
            )
            train_df = train_df.filter(col(KEY) != deferred_key).unionByName(
                deferred_df
            )

        train_period = self._period(greatest("received_at", "reported_at"))
        stage_ends = self._stage_ends(train_df, train_period)
        staged_train_df = train_df.withColumn(
            "group", _stage_index(train_period, stage_ends)
        )
        versions = [version, *self._learn(version, staged_train_df, len(stage_ends))]
        records = [version.to_record() for version in versions]
        deferred_key = None if stage_ends else train_df.agg(F.max(KEY)).first()[0]
        progress = records[-1] | {"batch": batch_id, "waiting": deferred_key}
        for table, rows in (self.models, records[1:]), (self._progress, [progress]):
            table.upsert(
                create_local_dataframe(self.spark, rows, table.schema).coalesce(1),
                batch_id,
            )

        staged_forms = new_forms.withColumn(
            "stage", _stage_index(self._period(col("received_at")), stage_ends)
        )
        networks = [version.learner.network for version in versions]
        scored = score_with_assigned_network(
            staged_forms, networks, self._features, "stage"
        )
        self.table.upsert(
            scored.withColumn("model_version", versions[0].number + col("stage")),
            batch_id,
        )

    def _learn(
        self, version: _ModelVersion, train_df: DataFrame, n_stages: int
    ) -> Iterator[_ModelVersion]:
        """Run one training pass per stage, in order, yielding a new model version after each."""
        for first_stage in range(0, n_stages, GROUPS_PER_PAGE):
            page = train_df.filter(
                col("group").between(first_stage, first_stage + GROUPS_PER_PAGE - 1)
            )
            with Shards(page, KEY, self._options, fit_share=1.0) as shards:
                for stage, layout in shards.layouts.items():
                    assignment = Assignment(
                        stage, self._options, version.learner, version.number
                    )
                    learner = version.learner.with_vector(
                        run_pass(shards, [assignment])[0].state
                    )
                    version = _ModelVersion(
                        version.number + 1, version.n_examples + layout.n_fit, learner
                    )
                    yield version

    def _period(self, timestamp: Column) -> Column:
        return floor(unix_seconds(timestamp) / self._period_seconds)

    def _stage_ends(self, train_df: DataFrame, period: Column) -> list[int]:
        """Return the last period of each model update, collecting only one count per period.

        Adjacent periods are merged until an update has a full mini-batch.
        """
        counts = sorted(train_df.groupBy(period).count().collect())
        remaining = sum(count for _, count in counts)
        if remaining < 2:
            return []
        stage_ends, stage_size = [], 0
        for period_index, count in counts:
            stage_size = stage_size + count
            remaining = remaining - count
            if min(stage_size, remaining) >= self._options.batch_size or remaining == 0:
                stage_ends.append(period_index)
                stage_size = 0
        return stage_ends

    def _progress_before(self, batch_id: int) -> tuple[_ModelVersion, int | None]:
        latest = self._progress.changes_of(batch_id - 1).first()
        if latest is None:
            return _ModelVersion(0, 0, self._first_learner), None
        learner = self._first_learner.with_vector(np.frombuffer(latest.state))
        return (
            _ModelVersion(latest.model_version, latest.n_examples, learner),
            latest.waiting,
        )


def _stage_index(period: Column, stage_ends: Sequence[int]) -> Column:
    """Return the number of stages that end before ``period``."""
    return size(
        F.filter(lit(list(stage_ends)).cast("array<bigint>"), lambda end: end < period)
    )
