"""Test that a restart runs only incomplete stages and never reuses output from a different input."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, upper

from riskloom.llm.staging import publish_stages
from tests.llm.support import documents
from tests.support import assert_same_rows


def without_nulls(docs):
    return docs.dropna()


def in_capitals(docs):
    return docs.withColumn("text", upper("text"))


def stopped(docs):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


def test_restart_resumes_after_last_completed_stage(spark, tmp_path):
    docs = documents(spark, ["a", None, "b"])
    with pytest.raises(PySparkException):
        publish_stages(docs, {"first": without_nulls, "second": stopped}, str(tmp_path))
    tables = publish_stages(
        docs.repartition(2), {"first": stopped, "second": in_capitals}, str(tmp_path)
    )
    assert_same_rows(tables["first"], [(0, "a"), (2, "b")])
    assert_same_rows(tables["second"], [(0, "A"), (2, "B")])


def test_recomputes_when_inputs_or_upstream_stages_change(spark, tmp_path):
    docs, calls = documents(spark, ["a", None]), []
    last_stage = {"last": lambda df: calls.append(df) or df}
    for input_df, stages, side_inputs, expected_count in [
        (docs, last_stage, [], 2),
        (docs.union(docs), last_stage, [], 4),
        (documents(spark, ["a", "null"]), last_stage, [], 2),
        (docs.limit(0), last_stage, [], 0),
        (docs, last_stage, [docs], 2),
        (docs, {"first": without_nulls, **last_stage}, [], 1),
    ]:
        calls.clear()
        assert (
            publish_stages(input_df, stages, str(tmp_path), side_inputs)["last"].count()
            == expected_count
            and calls
        )
