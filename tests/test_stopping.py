"""Test early stopping replay against a sequential reference implementation."""

import math
from random import Random

import pytest

from riskloom.operators import stopping
from tests.support import assert_same_rows

SCHEMA = "run_id string, step int, val_loss double"


def reference_early_stopping(history, patience):
    best_step, best_loss, wait_count = None, None, 0
    for n_steps, (step, loss) in enumerate(sorted(history.items()), start=1):
        if (
            loss is not None
            and math.isfinite(loss)
            and (best_loss is None or loss < best_loss)
        ):
            best_step, best_loss, wait_count = step, loss, 0
        elif (wait_count := wait_count + 1) == patience:
            break
    return best_step, best_loss, step, wait_count == patience, n_steps


def test_tied_loss_is_not_an_improvement_and_steps_after_stop_are_ignored(spark):
    losses = [
        ("r", step, loss) for step, loss in enumerate([0.70, 0.60, 0.60, 0.65, 0.50])
    ]
    result_df = stopping.early_stopping(
        spark.createDataFrame(losses, SCHEMA), patience=2
    )
    assert_same_rows(result_df, [("r", 2, 1, 0.60, 3, True, 4)])


@pytest.mark.parametrize("block_bits", [2, stopping.BLOCK_BITS])
def test_early_stopping_matches_reference_within_and_across_blocks(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(stopping, "BLOCK_BITS", block_bits)
    rng = Random(4)

    def sample_loss(step):
        invalid_losses = [None, math.nan, -math.inf]
        return rng.choice([round(rng.random() - step / 25, 1)] * 9 + invalid_losses)

    histories = {
        str(run): {
            step: sample_loss(step)
            for step in rng.sample(range(80), rng.randint(1, 70))
        }
        for run in range(60)
    } | {"never finite": dict.fromkeys(range(9), math.nan)}
    patience_by_run = {run: rng.choice([1, 3, 5, 8]) for run in histories}
    loss_rows = [
        (run, *entry) for run, history in histories.items() for entry in history.items()
    ]
    result_df = stopping.early_stopping(
        spark.createDataFrame(loss_rows + loss_rows[::7], SCHEMA),
        spark.createDataFrame(patience_by_run.items(), "run_id string, patience int"),
    )
    assert_same_rows(
        result_df,
        [
            (run, n, *reference_early_stopping(histories[run], n))
            for run, n in patience_by_run.items()
        ],
    )
