"""Test that training queries produce networks that outperform simple baselines on held-out data."""

import math

import numpy as np
import pytest

from riskloom.queries import inputs_sql, streams
from riskloom.queries.scoring_sql import SCORE_NEW_ROWS
from riskloom.screening import FEATURES, LABEL
from tests.support import mean_cross_entropy, rank_auc, run_sql


@pytest.fixture(scope="module")
def cleaned(medium_tables):
    return run_sql(medium_tables, f"FROM {inputs_sql.CLEANED}").to_pandas()


@pytest.fixture(scope="module")
def held_out(cleaned):
    return cleaned[cleaned.split_name == "test"]


@pytest.fixture(scope="module")
def raw_features(medium_tables):
    labelled_sql = f"FROM {inputs_sql.apply_preparation(inputs_sql.RAW)} WHERE is_diabetic IN (0, 1)"
    pdf = run_sql(
        medium_tables, f"SELECT *, is_diabetic AS label {labelled_sql}"
    ).to_pandas()
    return pdf.fillna(dict.fromkeys(FEATURES, 0))


def best_single_feature_auc(pdf):
    return max(
        0.5 + abs(rank_auc(pdf[feature], pdf.label) - 0.5) for feature in FEATURES
    )


def constant_baseline_loss(pdf):
    return mean_cross_entropy(np.full(len(pdf), pdf.label.mean()), pdf.label)


def matched(result_df, input_pdf):
    """Join the result to its input, asserting that each input row matches exactly once."""
    joined_pdf = result_df.toPandas().merge(input_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(input_pdf)
    return joined_pdf


def assert_beats_baselines(pdf):
    assert rank_auc(pdf.probability, pdf.label) > best_single_feature_auc(pdf) + 0.05
    assert mean_cross_entropy(
        pdf.probability, pdf.label
    ) < 0.9 * constant_baseline_loss(pdf)


@pytest.fixture(scope="module")
def stored_scores(medium_tables):
    return (
        run_sql(medium_tables, SCORE_NEW_ROWS)
        .to_pandas()
        .set_index("row_id")
        .probability
    )


def test_online_training_outperforms_stored_model(spark, medium_tables, stored_scores):
    scores_pdf = (
        streams.stream_online_training(spark, medium_tables)
        .toPandas()
        .sort_values("received_at")
    )
    assert sorted(scores_pdf.row_id) == sorted(stored_scores.index)
    assert scores_pdf.model_version.is_monotonic_increasing
    initial_scores_pdf = scores_pdf[scores_pdf.model_version == 0]
    assert initial_scores_pdf.probability.tolist() == pytest.approx(
        stored_scores[initial_scores_pdf.row_id].tolist()
    )
    recent_scores_pdf = scores_pdf[len(scores_pdf) // 2 :].dropna(subset="label")
    stored_loss = mean_cross_entropy(
        stored_scores[recent_scores_pdf.row_id].to_numpy(), recent_scores_pdf.label
    )
    assert (
        mean_cross_entropy(recent_scores_pdf.probability, recent_scores_pdf.label)
        < stored_loss
    )
