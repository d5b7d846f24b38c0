"""Test that corpus operator results are unaffected by executor loss or Spark session configuration."""

import pytest

from riskloom.llm import queries
from tests.support import assert_same_rows, run_queries, settings

QUERIES = [
    queries.benchmark_leaks,
    queries.near_duplicates,
    queries.predicted_languages,
    queries.stored_token_ids,
    queries.later_passages,
    queries.repeated_words,
    queries.packed_pieces,
    queries.page_verdicts,
]


@pytest.fixture(scope="module")
def expected(spark, medium_tables):
    return {
        query: future.result()
        for query, future in run_queries(spark, medium_tables, QUERIES).items()
    }


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.later_passages, queries.packed_pieces]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, medium_tables, expected, query
):
    result_df = query(spark, medium_tables)
    result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected[query])


@pytest.mark.parametrize(
    "changes",
    [
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        },
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ],
    ids=["not adaptive", "tiny batches"],
)
def test_results_are_independent_of_spark_config(
    spark, medium_tables, expected, changes
):
    with settings(spark, changes):
        for query, future in run_queries(spark, medium_tables, QUERIES).items():
            assert_same_rows(future.result(), expected[query])
