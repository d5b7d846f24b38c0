"""Test helpers for running queries and comparing results."""

import importlib
import math
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

import riskloom.queries


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def rows_scanned(spark):
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_list = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            jvm_context.statusStore()
            .stageList(empty_list, False, False, no_quantiles, empty_list)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    baseline_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    counts = []
    yield counts
    counts += [
        stage.inputRecords()
        for stage in takewhile(
            lambda stage: stage.stageId() > baseline_stage_id, iter_stages()
        )
    ]


def run_queries(spark, tables_dir, queries):
    """Return a dict mapping each query to a future for its Arrow table.

    Queries run concurrently because a single small query leaves most cores idle.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, tables_dir).toArrow(), query
            )
            for query in queries
        }


def sql_query_cases():
    """Yield a (query function, SQL statement) test case for each query with a SQL equivalent."""
    for module_info in pkgutil.iter_modules(
        riskloom.queries.__path__, "riskloom.queries."
    ):
        if module_info.name.endswith("_sql") and not module_info.name.endswith(
            "inputs_sql"
        ):
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, statement in vars(
                importlib.import_module(module_info.name)
            ).items():
                query = getattr(module, name.lower(), None)
                if (
                    name.isupper()
                    and getattr(query, "__module__", None) == module.__name__
                ):
                    yield pytest.param(query, statement, id=name.lower())


def run_sql(tables_dir, statement):
    """Run SQL in DuckDB with a view for each Parquet table in the directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def as_rows(result):
    """Convert a Spark DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if hasattr(result, "to_pydict"):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def collect_column(df, name):
    """Collect a column's values into a list, preserving row order."""
    return [row[name] for row in df.collect()]


def is_close(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(is_close, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match regardless of order, comparing floats with a tolerance of 1e-9."""
    actual, expected = as_rows(actual), as_rows(expected)
    assert len(actual) == len(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row):
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            f"{row[i] + 0.0:.6e}" if row[i] is not None else "" for i in float_indices
        ]

    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    mismatches = [pair for pair in pairs if not is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:3]}"


def rank_auc(scores, labels):
    """Compute ROC AUC from the rank sum of the positive examples (Mann-Whitney U)."""
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positives = labels.sum()
    return (ranks[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def mean_cross_entropy(probabilities, labels):
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


def pearson(left, right):
    """Return the number of finite pairs and their Pearson correlation (None if undefined)."""
    left = np.array(left, float)
    right = np.array(right, float)
    finite_mask = np.isfinite(left) & np.isfinite(right)
    has_variance = len(set(left[finite_mask])) > 1 and len(set(right[finite_mask])) > 1
    return int(finite_mask.sum()), (
        float(np.corrcoef(left[finite_mask], right[finite_mask])[0, 1])
        if has_variance
        else None
    )
