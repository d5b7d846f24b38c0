"""Jobs that join the stream of forms with the stream of diagnoses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import classification as C
from riskloom.learning.scoring import RiskModel
from riskloom.screening import KEY, LABEL
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.job import StreamingJob, store_changes


def with_current_label(forms: DataFrame, form: Column, reports: DataFrame) -> DataFrame:
    """Return one updating row per key: its ``form``, latest ``label`` and that label's ``reported_at``.

    Either side is null until it arrives. A stream-stream join would match every duplicate of a form
    with every report for it. Aggregating the union of both streams keeps one state row per key and
    lets an amended label replace the earlier one.
    """
    report = struct("reported_at", col(LABEL).alias("label"))
    events = forms.select(KEY, form.alias("form")).unionByName(
        reports.filter(C.is_labelled(LABEL)).select(KEY, report.alias("report")),
        allowMissingColumns=True,
    )
    latest = events.groupBy(KEY).agg(
        F.max("form").alias("form"), F.max("report").alias("report")
    )
    return latest.select(KEY, "form", "report.*")


class LiveMetrics(StreamingJob):
    """Maintains a confusion matrix per site for the forms that have a diagnosis.

    Each batch retracts its forms' previous contributions and adds their current ones, so the totals
    never need a full recomputation.
    """

    @property
    def table(self) -> KeyedTable:
        """The metrics table, with one row per site."""
        count_fields = ", ".join(f"{name} bigint" for name in C.CONFUSION_COUNTS)
        ratio_fields = ", ".join(f"{name} double" for name in C.CONFUSION_RATIOS)
        return self._table(
            "sites", f"site string, {count_fields}, {ratio_fields}", "site"
        )

    @property
    def outcomes(self) -> KeyedTable:
        """The outcomes table, with one row per diagnosed form."""
        return self._table(
            "outcomes", "row_id bigint, site string, prediction int, label int", KEY
        )

    def start(
        self, forms: DataFrame, reports: DataFrame, model: RiskModel
    ) -> StreamingQuery:
        """Consume the form and report streams; either may lag arbitrarily far behind the other."""
        joined = with_current_label(
            model.score(forms), struct("site", "prediction"), reports
        )
        labelled_forms = joined.dropna(subset=["form", "label"]).select(
            KEY, "form.*", "label"
        )
        return self._for_each_batch(labelled_forms, self._update)

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        current = store_changes(self.outcomes, changes, batch_id)
        previous = self.outcomes.read(before=batch_id, matching=current.select(KEY))
        signed_outcomes = current.withColumn("sign", lit(1)).unionByName(
            previous.withColumn("sign", lit(-1))
        )
        deltas = signed_outcomes.groupBy("site").agg(
            *C.confusion_counts(col("label"), col("prediction"), col("sign"))
        )
        previous_totals = self.table.read(
            before=batch_id, matching=current.select("site")
        )
        totals = (
            deltas.unionByName(previous_totals.select(deltas.columns))
            .groupBy("site")
            .agg(*[F.sum(name).alias(name) for name in C.CONFUSION_COUNTS])
        )
        self.table.upsert(totals.withColumns(C.confusion_ratios()), batch_id)
