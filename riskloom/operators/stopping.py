"""Simulate early stopping on logged validation losses.

The input has ``run_id``, ``step`` and ``val_loss``, and is deduplicated by run and step. A step
*improves* if its loss is finite and strictly below all earlier ones. A run stops once ``patience``
consecutive logged steps have failed to improve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from riskloom.functions.columns import finite
from riskloom.operators.joins import join_group_stats
from riskloom.runtime import checkpoint, create_local_dataframe

# Steps are distinct 32-bit integers, so there are at most 2^16 steps per block and 2^16 blocks per run.
BLOCK_BITS = 16


def _progress(losses: DataFrame) -> DataFrame:
    """Return each logged step with its one-based ``epoch``, the ``best`` step so far and run totals.

    Windows are computed within blocks of steps and then across blocks, never over all of a run's steps.
    """
    valid_losses = losses.filter(col("run_id").isNotNull() & col("step").isNotNull())
    steps = valid_losses.dropDuplicates(["run_id", "step"]).select(
        "run_id",
        "step",
        finite("val_loss").alias("val_loss"),
        shiftright("step", BLOCK_BITS).alias("block"),
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("step")
    candidate = when(col("val_loss").isNotNull(), struct("val_loss", "step", "epoch"))
    block_progress = steps.withColumn(
        "epoch", row_number().over(block_window).cast("bigint")
    ).withColumns(
        {
            "best": F.min(candidate).over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "ends_block": lead("step").over(block_window).isNull(),
        }
    )
    block_progress = checkpoint(block_progress)

    run_window = Window.partitionBy("run_id")
    preceding_window = run_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    renumbered_best = col("best").withField(
        "epoch", col("best.epoch") + col("epochs_before")
    )
    block_stats = (
        block_progress.filter("ends_block")
        .withColumn(
            "epochs_before", coalesce(F.sum("epoch").over(preceding_window), lit(0))
        )
        .select(
            "run_id",
            "block",
            "epochs_before",
            F.min(renumbered_best).over(preceding_window).alias("best_before"),
            F.sum("epoch").over(run_window).alias("n_logged"),
            F.min("best.val_loss").over(run_window).alias("lowest_logged"),
        )
    )
    return block_progress.join(block_stats, ["run_id", "block"]).withColumns(
        {
            "epoch": col("epoch") + col("epochs_before"),
            "best": least("best_before", renumbered_best),
        }
    )


def _compute_stopping_points(progress: DataFrame) -> DataFrame:
    """Return the stopping point for each run and ``patience`` value."""
    is_patience_exhausted = col("epoch") - coalesce("best.epoch", lit(0)) == col(
        "patience"
    )
    stopping_point = struct(
        col("best.step").alias("best_step"),
        col("best.val_loss").alias("best_val_loss"),
        col("step").alias("stop_step"),
        is_patience_exhausted.alias("stopped_early"),
        col("epoch").cast("int").alias("n_epochs"),
        "n_logged",
        "lowest_logged",
    )
    candidates = progress.filter(
        is_patience_exhausted | (col("epoch") == col("n_logged"))
    )
    earliest = candidates.groupBy("run_id", "patience").agg(
        min_by(stopping_point, "epoch").alias("ending")
    )
    return earliest.select("run_id", "patience", "ending.*")


def early_stopping(losses: DataFrame, patience: int | DataFrame = 10) -> DataFrame:
    """Return each run's stopping step (its last step if it never stops) and the best step up to it.

    ``patience`` is either a single integer or a DataFrame of ``run_id`` and ``patience``.
    """
    if isinstance(patience, DataFrame):
        progress = join_group_stats(_progress(losses), patience, ["run_id"])
    else:
        progress = _progress(losses).withColumn("patience", lit(patience))
    return _compute_stopping_points(progress).drop("n_logged", "lowest_logged")


def patience_sweep(
    losses: DataFrame, patiences: Sequence[int] = (1, 2, 3, 5, 10, 20)
) -> DataFrame:
    """Report the epochs saved and the effect on loss for each patience, over runs with a finite loss."""
    stopping_points = _compute_stopping_points(
        _progress(losses).withColumn("patience", explode(lit(list(patiences))))
    )
    has_finite_loss = col("lowest_logged").isNotNull()

    def sum_over_valid_runs(value: Column) -> Column:
        return F.sum(when(has_finite_loss, value.cast("bigint")).otherwise(0))

    patience_df = create_local_dataframe(
        losses.sparkSession, zip(patiences), "patience int"
    )
    return (
        stopping_points.unionByName(patience_df, allowMissingColumns=True)
        .groupBy("patience")
        .agg(
            count_if(has_finite_loss).alias("n_runs"),
            sum_over_valid_runs(col("stopped_early")).alias("n_stopped"),
            sum_over_valid_runs(col("n_epochs")).alias("epochs_used"),
            sum_over_valid_runs(col("n_logged") - col("n_epochs")).alias(
                "epochs_saved"
            ),
            sum_over_valid_runs(
                ~col("best_val_loss").eqNullSafe(col("lowest_logged"))
            ).alias("n_worse"),
            avg("best_val_loss").alias("mean_best_loss"),
        )
    )
