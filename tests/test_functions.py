"""Tests for column expressions: parsing, missing values, clipping, dates and classification."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit, rand

from riskloom.functions import classification, columns, parsing, statistics
from tests.support import is_close

NAN, INF = math.nan, math.inf


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(function(col("v"))).collect()]


def test_parse_number_accepts_decimal_literals(spark):
    expected = {
        "1.5": 1.5,
        "1E3": 1000.0,
        "+5": 5.0,
        "05": 5.0,
        "5.": 5.0,
        ".5": 0.5,
        "  -2e-2 ": -0.02,
    }
    assert apply(spark, parsing.parse_number, expected) == list(expected.values())


def test_parse_number_returns_null_for_invalid_input(spark):
    # Synthetic examples of malformed cell values.
    texts = [
        None,
        "",
        " ",
        "abc",
        "1d",
        "2f",
        "1,000",
        "0x1F",
        "0x1p3",
        "inf",
        "Infinity",
        "NaN",
        "1e999",
        "180 lb",
        "１２",
        "1 2",
        ".",
        "-",
        "1e",
        "5\n",
        "\t5",
        "9" * 50_000 + "x",
    ]
    assert apply(spark, parsing.parse_number, texts) == [None] * len(texts)


def test_parse_boolean_ignores_case_but_not_whitespace(spark):
    texts = ["True", "FALSE", " true", "t", "yes", "1", "true\n", None]
    assert apply(spark, parsing.parse_boolean, texts) == [True, False] + [None] * 6


def test_missing_tokens_match_exactly(spark):
    assert len(set(parsing.MISSING_TOKENS)) == 19
    non_missing = ["na", " NA", "none", "NAN", " "]
    actual = apply(
        spark, parsing.without_missing_tokens, [*parsing.MISSING_TOKENS, *non_missing]
    )
    assert actual == [None] * 19 + non_missing


def test_infers_narrowest_compatible_column_type(spark):
    cases = [
        (["1", " -2 ", "+03", str(2**63 - 1)], "long"),
        (["1", None], "double"),
        (["1", str(2**63)], "double"),
        (["1", "2."], "double"),
        ([None, None], "double"),
        (["true", "FALSE", None], "boolean"),
        (["true", "1"], "string"),
        (["1", "inf"], "string"),
    ]
    cells = [
        (case_id, cell) for case_id, (texts, _) in enumerate(cases) for cell in texts
    ]
    df = spark.createDataFrame(cells, "number int, cell string")
    actual = df.groupBy("number").agg(parsing.inferred_type(col("cell"))).collect()
    assert [data_type for _, data_type in sorted(actual)] == [
        data_type for _, data_type in cases
    ]


def test_finite_replaces_only_non_finite_values_with_null(spark):
    values = [1.5, 1.7e308, 5e-324, NAN, INF, -INF, None]
    assert apply(spark, columns.finite, values, "double") == values[:3] + [None] * 4


def test_clip_preserves_nulls_and_ignores_null_bounds(spark):
    values = [-5.0, 0.5, 5.0, None]
    assert apply(spark, lambda v: columns.clip(v, 0.0, 1.0), values, "double") == [
        0,
        0.5,
        1,
        None,
    ]
    assert apply(spark, lambda v: columns.clip(v, None, 1.0), values, "double") == [
        -5,
        0.5,
        1,
        None,
    ]


def test_column_names_with_special_characters_are_quoted(spark):
    df = spark.createDataFrame([(1, 2)], ["hba1c.pct", "a`b"])
    assert df.select(columns.named("hba1c.pct") + columns.named("a`b")).first()[0] == 3


def test_dates_are_in_utc(spark):
    timestamps = [
        datetime(2025, 1, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    assert apply(spark, columns.utc_date, timestamps, "timestamp") == [
        date(2025, 1, 31),
        date(1969, 12, 31),
    ]
    assert apply(spark, columns.utc_month, timestamps, "timestamp") == [
        date(2025, 1, 1),
        date(1969, 12, 1),
    ]


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 1001, numPartitions=7).withColumn("v", lit(0.1) + 0 * rand())
    value = col("v")
    stats_df = df.agg(
        statistics.mean(value),
        statistics.sample_std(value),
        statistics.spread(value),
        statistics.pearson(value, col("id").cast("double")),
    )
    assert tuple(stats_df.first()) == (0.1, 0.0, 1.0, None)


def test_extreme_logits_do_not_overflow(spark):
    logits = [-1e308, -1000.0, 0.0, 1000.0]
    assert apply(spark, classification.sigmoid, logits, "double") == [
        0.0,
        0.0,
        0.5,
        1.0,
    ]
    losses = apply(
        spark, lambda z: classification.cross_entropy(z, 1), logits, "double"
    )
    assert is_close(losses, [1e308, 1000.0, math.log(2), 0.0])


def test_positive_class_threshold_is_inclusive(spark):
    logits = [-1e-300, -0.0, 0.0, None]
    assert apply(spark, classification.predicted_class, logits, "double") == [
        0,
        1,
        1,
        None,
    ]
    assert apply(
        spark, lambda z: classification.predicted_class(z, 0.9), [2.1, 2.2], "double"
    ) == [0, 1]
    with pytest.raises(ValueError, match="threshold"):
        classification.predicted_class(lit(0.0), 1.0)


def test_type_inference_accounts_for_numeric_overflow(spark):
    expected = {
        "9" * 18: "long",
        "9" * 19: "double",
        "-1.": "double",
        "9" * 400 + ".5": "string",
        "1.5\n": "string",
    }
    df = spark.createDataFrame([(cell,) for cell in expected], "cell string")
    assert (
        dict(df.groupBy("cell").agg(parsing.inferred_type(col("cell"))).collect())
        == expected
    )
