"""Early stopping on the stream of losses logged by active training runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.experiments import parameter
from riskloom.operators.stopping import early_stopping
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming.job import StreamingJob


def parse_run_patience(default: int) -> Column:
    """Return a run's patience parameter if it is a positive integer, otherwise ``default``."""
    raw_value = parameter("patience")
    patience = when(raw_value.rlike(r"\A[0-9]{1,9}\z"), raw_value).cast("int")
    return when(patience > 0, patience).otherwise(default)


class StoppingMonitor(StreamingJob):
    """Tracks each run's best step and the step at which early stopping triggered, if any.

    A late-arriving step can invalidate any earlier result, so steps are stored in a table and each
    batch recomputes the affected runs. A run's history does not have to fit in one task's state.
    """

    @property
    def table(self) -> KeyedTable:
        """The early stopping results, with one row per run."""
        schema = "run_id string, patience int, best_step int, best_val_loss double, stop_step int"
        return self._table("verdicts", schema, "run_id")

    def start(
        self, losses: DataFrame, runs: DataFrame, default_patience: int = 10
    ) -> StreamingQuery:
        """Consume the loss stream. ``runs`` is a static DataFrame of ``run_id`` and ``params``."""
        steps = self._table(
            "steps", "run_id string, step int, val_loss double", "run_id", "step"
        )

        def evaluate_runs(batch_df: DataFrame, batch_id: int) -> None:
            upserted_steps = steps.upsert(
                batch_df.dropDuplicates(["run_id", "step"]), batch_id
            )
            affected_runs = upserted_steps.select("run_id").distinct()
            history = steps.read(before=batch_id + 1, matching=affected_runs)
            patience_by_run = affected_runs.join(runs, "run_id", "left").select(
                "run_id", parse_run_patience(default_patience).alias("patience")
            )
            results = early_stopping(history, patience_by_run)
            stop_step = when(col("stopped_early"), col("stop_step"))
            self.table.upsert(results.withColumn("stop_step", stop_step), batch_id)

        return self._for_each_batch(
            losses.select("run_id", "step", "val_loss"), evaluate_runs
        )
