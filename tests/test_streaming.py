"""Test that streaming jobs match batch results regardless of arrival order, restarts and crashes."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskloom.queries import inputs, streams, streams_sql
from riskloom.runtime import create_local_dataframe
from riskloom.screening import DATA_ROOTS, DATASET_KEYWORDS
from riskloom.sources import storage
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.datasets import DatasetCatalogue
from riskloom.streaming.forms import (
    DailyProfile,
    FormScores,
    LatestRisk,
    deduplicate_forms,
)
from riskloom.streaming.losses import StoppingMonitor
from riskloom.streaming.online_training import OnlineTraining
from riskloom.streaming.outcomes import LiveMetrics
from tests.sample_files import write_files
from tests.support import assert_same_rows, run_sql


class StreamFeeder:
    """Writes tables to a file source in three shuffled batches, each duplicating some rows of the first."""

    def __init__(self, spark, tables, folder):
        self.spark = spark
        self.tables = tables
        self.folder = folder

    def deliver(self, name, batch_index):
        table = pq.read_table(f"{self.tables}/{name}.parquet")
        batches = np.array_split(
            np.random.default_rng(len(name)).permutation(len(table)), 3
        )
        (self.folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        rows = table.take(pa.array([*batches[batch_index], *batches[0][:20]]))
        pq.write_table(rows, self.folder / f"{name}.parquet" / f"{batch_index}.parquet")

    def stream(self, name):
        return stream_table(self.spark, str(self.folder), name)


@pytest.fixture
def inbox(spark, small_tables, tmp_path):
    return StreamFeeder(spark, small_tables, tmp_path / "inbox")


@pytest.fixture(scope="module")
def model(spark, small_tables):
    return inputs.load_latest_model(spark, small_tables)


def run_with_restarts(feeder, table_names, start_query, failing_table=None):
    """Run the job once per input batch.

    If `failing_table` is set, the second run crashes just before publishing that table and is retried.
    """
    write_bytes = storage.write_bytes

    def write_bytes_or_fail(spark, path, content):
        if f"/{failing_table}/" in path:
            raise InterruptedError("stopped")
        write_bytes(spark, path, content)

    for batch_index in range(3):
        for name in table_names:
            feeder.deliver(name, batch_index)
        if failing_table and batch_index == 1:
            with (
                pytest.MonkeyPatch.context() as patch,
                pytest.raises(StreamingQueryException, match="stopped"),
            ):
                patch.setattr(storage, "write_bytes", write_bytes_or_fail)
                start_query().awaitTermination()
        start_query().awaitTermination()


def test_form_scores(spark, small_tables, inbox, model, tmp_path):
    job = FormScores(spark, f"{tmp_path}/job")
    run_with_restarts(
        inbox, ["intake_rows"], lambda: job.start(inbox.stream("intake_rows"), model)
    )
    assert_same_rows(job.read(), run_sql(small_tables, streams_sql.STREAM_SCORE_INTAKE))


def test_duplicate_forms_are_partially_deduplicated_before_shuffle(spark, tmp_path):
    skewed_df = spark.range(30_000, numPartitions=2).selectExpr(
        "if(id < 5, id, 0) AS row_id"
    )
    skewed_df.write.parquet(f"{tmp_path}/forms")
    deduplicated_df = deduplicate_forms(
        spark.readStream.schema(skewed_df.schema).parquet(f"{tmp_path}/forms")
    )
    writer = deduplicated_df.writeStream.format("noop").option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (
        state.numRowsTotal == 5 and state.customMetrics["numDroppedDuplicateRows"] < 10
    )


def test_latest_risk(spark, small_tables, inbox, model, tmp_path):
    job = LatestRisk(spark, f"{tmp_path}/job")
    run_with_restarts(
        inbox,
        ["intake_rows"],
        lambda: job.start(inbox.stream("intake_rows"), model),
        "risks",
    )
    assert_same_rows(
        job.table.read(), run_sql(small_tables, streams_sql.STREAM_LATEST_RISK)
    )


def test_daily_profile(spark, small_tables, inbox, tmp_path):
    job = DailyProfile(spark, f"{tmp_path}/job")
    run_with_restarts(
        inbox, ["intake_rows"], lambda: job.start(inbox.stream("intake_rows")), "days"
    )
    assert_same_rows(
        job.table.read(), run_sql(small_tables, streams_sql.STREAM_DAILY_PROFILE)
    )


def test_live_metrics(spark, small_tables, inbox, model, tmp_path):
    job = LiveMetrics(spark, f"{tmp_path}/job")
    table_names = ["intake_rows", "intake_labels"]
    run_with_restarts(
        inbox,
        table_names,
        lambda: job.start(*map(inbox.stream, table_names), model),
        "sites",
    )
    assert_same_rows(
        job.table.read(), run_sql(small_tables, streams_sql.STREAM_LIVE_METRICS)
    )


def test_stopping_monitor(spark, small_tables, inbox, tmp_path):
    job = StoppingMonitor(spark, f"{tmp_path}/job")
    runs_df = read_table(spark, small_tables, "training_runs")
    run_with_restarts(
        inbox,
        ["epoch_losses"],
        lambda: job.start(inbox.stream("epoch_losses"), runs_df),
        "verdicts",
    )
    assert_same_rows(
        job.table.read(), run_sql(small_tables, streams_sql.STREAM_EARLY_STOPPING)
    )


def test_dataset_catalogue(spark, small_tables, inbox, tmp_path):
    job = DatasetCatalogue(spark, f"{tmp_path}/job")

    def start_query():
        return job.start(inbox.stream("data_files"), DATA_ROOTS, DATASET_KEYWORDS)

    run_with_restarts(inbox, ["data_files"], start_query, "catalogue")
    assert_same_rows(
        job.table.read().drop("error"), streams.stream_new_datasets(spark, small_tables)
    )


def test_dataset_catalogue_ingests_from_binary_file_source(spark, tmp_path):
    job = DatasetCatalogue(spark, f"{tmp_path}/job")
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    for name, content in {
        "pima.csv": b"a,b\n1,\n",
        "deep/other.csv": b"a\n1\n2\n",
    }.items():
        write_files(tmp_path / "mounted", {name: content})
        reader = (
            spark.readStream.format("binaryFile")
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        job.start(
            reader.load(f"{tmp_path}/mounted"), None, DATASET_KEYWORDS
        ).awaitTermination()
    assert_same_rows(
        job.table.read().select("matched", "n_rows", "n_missing"),
        [(True, 1, 1), (False, 2, 0)],
    )


def test_online_training_gives_same_results_after_crash_recovery(
    spark, small_tables, model, tmp_path
):
    table_names = ["intake_rows", "intake_labels"]

    def run_job(folder, failing_table):
        job = OnlineTraining(spark, f"{folder}/job", model, period_days=90)
        feeder = StreamFeeder(spark, small_tables, folder / "inbox")
        run_with_restarts(
            feeder,
            table_names,
            lambda: job.start(*map(feeder.stream, table_names)),
            failing_table,
        )
        return job

    baseline_job = run_job(tmp_path / "calm", None)
    recovered_job = run_job(tmp_path / "crashed", "scores")
    assert_same_rows(recovered_job.table.read(), baseline_job.table.read())
    assert (
        baseline_job.table.read().count() == inputs.forms(spark, small_tables).count()
    )
    versions = sorted(
        recovered_job.models.read().select("model_version", "n_examples").collect()
    )
    assert [row.model_version for row in versions] == list(range(1, len(versions) + 1))
    assert (
        versions[-1].n_examples
        >= inputs.read_labelled_forms(spark, small_tables).count()
    )


def test_job_leaves_session_config_unchanged(spark, small_tables):
    original_conf = spark.conf.getAll
    streams.stream_daily_profile(spark, small_tables)
    assert spark.conf.getAll == original_conf and not spark.streams.active
