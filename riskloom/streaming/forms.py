"""Streaming jobs for screening forms, whose measures arrive as manually entered text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.columns import utc_date
from riskloom.learning.scoring import RiskModel
from riskloom.operators.cleaning import coerce_numeric
from riskloom.operators.profiling import range_aggregates
from riskloom.operators.reshaping import LongForm
from riskloom.screening import KEY, MEASURES
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.job import StreamingJob, store_changes


def deduplicate_forms(forms: DataFrame) -> DataFrame:
    """Deduplicate forms by key, however late a duplicate arrives. State holds one key per form.

    Unlike batch deduplication, Spark's streaming deduplication shuffles every duplicate row.
    Deduplicating each Arrow batch first limits the skew caused by a form that is resent many times.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[KEY], return_index=True)[1])

    return forms.mapInArrow(deduplicate_batches, forms.schema).dropDuplicates([KEY])


class FormScores(StreamingJob):
    """Scores every form exactly once."""

    def start(self, forms: DataFrame, model: RiskModel) -> StreamingQuery:
        """Start a query that appends the score of each previously unseen form."""
        inputs = forms.select(KEY, "person_id", *model.preparation.recipe.inputs)
        scores = model.score(deduplicate_forms(inputs)).drop("logit")
        return self._start(
            scores.writeStream.format("parquet").option("path", f"{self.folder}/scores")
        )

    def read(self) -> DataFrame:
        """Read the scores written so far."""
        schema = "row_id bigint, person_id bigint, probability double, prediction int"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/scores")


class LatestRisk(StreamingJob):
    """Maintains each person's risk score based on their latest form.

    The latest form is selected with a ``max`` aggregate, so late or duplicate forms cannot overwrite
    a newer one, and hot keys such as shared accounts are partially aggregated before the shuffle.
    Only the latest form per person is scored.
    """

    @property
    def table(self) -> KeyedTable:
        """The risk table, with one row per person."""
        schema = "person_id bigint, row_id bigint, probability double, prediction int"
        return self._table("risks", schema, "person_id")

    def start(self, forms: DataFrame, model: RiskModel) -> StreamingQuery:
        """Start a query that upserts the risk score of each person with an incoming form."""
        form = struct("measured_at", KEY, *model.preparation.recipe.inputs)
        latest = (
            forms.dropna(subset="person_id")
            .groupBy("person_id")
            .agg(F.max(form).alias("form"))
        )
        risks = model.score(latest.select("person_id", "form.*")).drop(
            "measured_at", "logit"
        )
        return self._for_each_batch(risks, partial(store_changes, self.table))


class DailyProfile(StreamingJob):
    """Maintains counts and ranges per measure and UTC measurement date. Late forms update past days."""

    @property
    def table(self) -> KeyedTable:
        """The profile table, with one row per day and measure."""
        schema = (
            "measured_on date, feature string, n_rows bigint, n_late bigint, n_values bigint, "
            "min_value double, max_value double, mean double, std double"
        )
        return self._table("days", schema, "measured_on", "feature")

    def start(self, forms: DataFrame, late_after_hours: int = 24) -> StreamingQuery:
        """Start a query that upserts the statistics of each day affected by an incoming form."""
        delay_micros = unix_micros("received_at") - unix_micros("measured_at")
        dated_forms = forms.dropna(subset="measured_at").select(
            KEY,
            utc_date("measured_at").alias("measured_on"),
            (delay_micros > late_after_hours * 3_600_000_000).alias("is_late"),
            *MEASURES,
        )
        deduplicated = coerce_numeric(deduplicate_forms(dated_forms), MEASURES)
        measure_structs = {
            name: struct(col(name).alias("number"), "is_late") for name in MEASURES
        }
        daily_stats = LongForm(
            deduplicated, measure_structs, ["measured_on"], "feature"
        ).agg(
            count("*").alias("n_rows"),
            count_if("value.is_late").alias("n_late"),
            count("value.number").alias("n_values"),
            *range_aggregates(col("value.number")),
        )
        return self._for_each_batch(daily_stats, partial(store_changes, self.table))
