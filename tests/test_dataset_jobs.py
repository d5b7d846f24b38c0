"""Tests for per-dataset preparation and training on all datasets, using pandas as the reference."""

import math

import numpy as np
import pandas as pd
import pytest
from riskloom.operators.splitting import train_quotas
from riskloom.plans.dataset_preparation import prepare_each
from riskloom.queries import files
from riskloom.screening import DATA_ROOTS, LABEL, MEASURES, RECIPE
from riskloom.sources.catalog import data_files, list_files
from riskloom.sources.datasets import load_datasets
from riskloom.sources.tables import read_table
from riskloom.sources.versions import current_path
from tests.support import collect_column


def make_screening_rows(n_rows, **overrides):
    """Build a pandas DataFrame of synthetic rows with the raw columns."""
    pdf = pd.DataFrame(
        np.random.default_rng(n_rows).lognormal(size=(n_rows, 5)), columns=MEASURES
    )
    return pdf.assign(**{LABEL: np.arange(n_rows) % 2} | overrides)


def prepare_with_pandas(pdf, boolean_columns):
    """Compute the expected features for one file. Raise ValueError if it cannot be binned."""
    pdf = pdf.drop(columns=LABEL).replace([np.inf, -np.inf], np.nan)
    for name in pdf.columns.difference(boolean_columns):
        q1, q3 = pdf[name].quantile([0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        if 100 * ((pdf[name] < lower - 1e-9) | (pdf[name] > upper + 1e-9)).sum() > len(
            pdf
        ):
            pdf[name] = pdf[name].clip(lower, upper)
    pdf["exercise_level"] = pdf.hrs_exercise_wk * pdf.exercise_intensity
    for binning in RECIPE.binnings:
        edges = pdf[binning.measure].quantile([0, 0.25, 0.5, 0.75, 1]).to_numpy()
        if not (np.diff(edges) > 1e-9).all():
            raise ValueError("repeated edges")
        bin_index = sum(pdf[binning.measure] > edge + 1e-9 for edge in edges[1:-1])
        pdf = pdf.assign(
            **{
                name: 1.0 * (bin_index == i)
                for i, name in enumerate(binning.indicators, 1)
            }
        )
    for name in RECIPE.numeric_features:
        pdf[name] = (pdf[name] - pdf[name].mean()) / (
            pdf[name].std(ddof=0) if pdf[name].nunique() > 1 else 1
        )
    return pdf


def test_prepared_datasets_match_pandas(spark, tables):
    valid_paths = collect_column(
        files.check_dataset_schemas(spark, tables).where("verdict = 'ok'"), "path"
    )
    cells = (
        load_datasets(data_files(read_table(spark, tables, "data_files"), DATA_ROOTS))
        .cells.toArrow()
        .to_pandas()
    )
    cells["value"] = cells.number_value.fillna(
        cells.text_value.map({"true": 1.0, "false": 0.0})
    )
    prepared_by_path = dict(
        list(
            files.prepare_datasets(spark, tables).toArrow().to_pandas().groupby("path")
        )
    )
    assert prepared_by_path
    for path, file_cells in cells[cells.path.isin(valid_paths)].groupby("path"):
        pdf = file_cells.pivot(
            index="row_no", columns=["column_no", "column_name"], values="value"
        )
        pdf = pdf.sort_index(axis=1).droplevel(0, axis=1)
        try:
            quotas = train_quotas(pdf[LABEL].value_counts().to_dict(), 0.2)
            expected = prepare_with_pandas(
                pdf, file_cells.column_name[file_cells.column_type == "boolean"]
            )
        except ValueError:
            continue
        rows = prepared_by_path.pop(path)
        actual = rows.pivot(
            index="row_no", columns=["feature_no", "feature"], values="value"
        ).sort_index(axis=1)
        assert list(actual.columns) == list(enumerate(expected.columns, 1))
        np.testing.assert_allclose(actual, expected, atol=1e-9)
        assert (
            rows.query("feature_no == 1 and split_name == 'train'")[LABEL]
            .value_counts()
            .to_dict()
            == quotas
        )
    assert not prepared_by_path


def test_skipped_datasets_are_reported_with_reason(spark, tmp_path):
    (tmp_path / "data").mkdir()
    for name, pdf in {
        "one class": make_screening_rows(30, is_diabetic=1),
        "too_few_rows_to_split": make_screening_rows(4),
        "repeated_bin_edges": make_screening_rows(30, weight=180),
        "text_columns": make_screening_rows(30, note="text"),
    }.items():
        pdf.to_csv(tmp_path / f"data/{name}.csv", index=False)
    prepared_df = prepare_each(
        load_datasets(data_files(list_files(spark, [f"{tmp_path}/data"]))),
        f"{tmp_path}/out",
    )
    assert prepared_df.count() == 30 * 12
    skipped_pdf = pd.read_parquet(f"{current_path(spark, f'{tmp_path}/out')}/skipped")
    assert len(skipped_pdf) == 3 and all(
        row.path.endswith(f"/{row.reason}.csv") for row in skipped_pdf.itertuples()
    )
