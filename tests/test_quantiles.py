"""Tests for exact quantiles against NumPy and approximate quantiles against their rank error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies

from riskloom.operators import selection
from riskloom.operators.quantiles import QUARTILES, column_quantiles, grouped_quantiles
from riskloom.queries import features, profiling
from riskloom.screening import MEASURES, RECIPE
from tests.support import assert_same_rows

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def make_edge_case_columns():
    rng = np.random.default_rng(3)
    n = 20_001
    return {
        "spread": rng.normal(size=n),
        "crowded": 1.7e9 + rng.random(n),
        "last.bits": np.r_[1 + np.arange(n - 1) * 2.0**-52, 1.001],
        "heaped": np.where(rng.random(n) < 0.6, 180.0, rng.normal(180, 0.1, n)),
        "all magnitudes": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 300, n),
        "zeros": rng.choice([-0.0, 0.0, 5e-324], n),
        "gaps": rng.choice([math.nan, math.inf, -math.inf, 1.0, 2.0, 7.0], n),
    }


def exact_quantile(values, p):
    sorted_values = np.sort(values[np.isfinite(values)])
    position = (len(sorted_values) - 1) * p
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def test_quartiles_use_linear_interpolation(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (3, None), (4, None)], "v int, empty double"
    )
    actual = column_quantiles(df, {"v": [0.25, 0.5, 0.75], "empty": [0.5]})
    assert list(actual) == ["v"]
    assert [quantile.value for quantile in actual["v"].values()] == [1.75, 2.5, 3.25]


def test_column_quantiles_are_exact(spark):
    columns = make_edge_case_columns()
    df = spark.createDataFrame(pd.DataFrame(columns))
    actual = column_quantiles(df, dict.fromkeys(columns, PROBABILITIES))
    for name, values in columns.items():
        assert [actual[name][p].value for p in PROBABILITIES] == [
            exact_quantile(values, p) for p in PROBABILITIES
        ]


def test_grouped_quantiles_are_exact(spark):
    groups = make_edge_case_columns() | {
        None: np.array([1.0, 2.0, 3.0, 4.0]),
        "one": np.array([5.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame([*rows, ("no values", None)], "site string, v double")
    actual = {
        row[0]: list(row[1:]) for row in grouped_quantiles(df, ["site"], "v").collect()
    }
    assert actual == {
        name: [exact_quantile(values, p) for p in QUARTILES.values()]
        for name, values in groups.items()
    }


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(strategies.lists(strategies.floats(-1e12, 1e12), min_size=1, max_size=40))
def test_quartiles_match_numpy_for_arbitrary_values(spark, values):
    df = spark.createDataFrame([(0, value) for value in values], "site int, v double")
    expected = [(0, *np.quantile(values, list(QUARTILES.values())))]
    assert_same_rows(grouped_quantiles(df, ["site"], "v"), expected)


def test_rank_selector_rejects_too_many_series(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_HISTOGRAM_ROWS", 10)
    with pytest.raises(ValueError, match="too many"):
        selection.RankSelector(
            spark.range(11).selectExpr("id AS series", "1D AS value")
        )


@pytest.fixture(scope="module")
def raw(medium_tables):
    return pd.read_parquet(f"{medium_tables}/health_records.parquet")


def assert_rank_is_close(values, estimate, p):
    n = len(values)
    assert (values < estimate).sum() <= (p + 0.001) * n + 1
    assert (values <= estimate).sum() >= (p - 0.001) * n - 1


def test_approx_site_quartiles_are_within_rank_error_bound(spark, medium_tables, raw):
    rows_by_site = {
        None if pd.isna(site) else site: rows
        for site, rows in raw.groupby("site", dropna=False)
    }
    actual = profiling.approx_site_quartiles(spark, medium_tables).collect()
    assert len(actual) == len(rows_by_site) * len(MEASURES)
    for row in actual:
        values = rows_by_site[row.site][row.feature].dropna()
        assert row.n_values == len(values)
        if values.empty:
            assert row[3:] == (None,) * 5
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for name, p in QUARTILES.items():
            assert_rank_is_close(values, row[name], p)


def test_approx_outlier_report_is_consistent_with_its_quartiles(
    spark, medium_tables, raw
):
    for row in features.approx_outlier_report(spark, medium_tables).collect():
        values = raw[row.feature].dropna()
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert_rank_is_close(values, row.q1, 0.25)
        assert_rank_is_close(values, row.q3, 0.75)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert (
            row.n_outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()
        )
        assert (row.n_rows, row.n_values) == (len(raw), len(values))
        assert row.capped == (row.n_outliers > len(raw) / 100)


def test_approx_bins_differ_from_exact_only_near_bin_edges(spark, medium_tables, raw):
    pdf = raw.merge(
        features.approx_quantile_bins(spark, medium_tables).toPandas(), on="row_id"
    )
    assert len(pdf) == len(raw)
    for binning in RECIPE.binnings:
        assert pdf[binning.name].isna().equals(pdf[binning.measure].isna())
        values = pdf[binning.measure].dropna()
        bins = pdf[binning.name].dropna().map(binning.levels.index)
        tolerance = 0.001 + 2 / len(values)
        for edge_index, p in enumerate(QUARTILES.values()):
            assert (bins[values <= values.quantile(p - tolerance)] <= edge_index).all()
            assert (bins[values > values.quantile(p + tolerance)] > edge_index).all()


def test_columns_are_batched_when_histogram_limit_is_exceeded(spark, monkeypatch):
    pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(300, 5)), columns=list("abcde")
    )
    monkeypatch.setattr(selection, "MAX_HISTOGRAM_ROWS", 400)
    actual = column_quantiles(spark.createDataFrame(pdf), dict.fromkeys(pdf, [0.5]))
    assert {
        name: quantiles[0.5].value for name, quantiles in actual.items()
    } == pytest.approx(pdf.median().to_dict())
