"""Command-line interface. Run with ``python -m riskloom JOB ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from riskloom import screening
from riskloom.learning.options import TrainingOptions
from riskloom.plans import training
from riskloom.plans.consolidation import ConsolidatedTable
from riskloom.plans.dataset_preparation import prepare_each
from riskloom.plans.exploration import explore
from riskloom.plans.preparation import prepare, read_raw
from riskloom.plans.scoring import score_forms
from riskloom.session import build_session
from riskloom.sources.catalog import data_files, list_files
from riskloom.sources.datasets import load_datasets
from riskloom.sources.models import load_risk_model
from riskloom.sources.readers import read_dataset
from riskloom.sources.versions import current_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. Options are validated before Spark starts."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    raw_options = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(TrainingOptions)
    }
    try:
        arguments.options = TrainingOptions.from_text(
            {k: v for k, v in raw_options.items() if v is not None}
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    arguments.job(
        SparkSession.getActiveSession() or build_session(arguments.master), arguments
    )


def _run_explore(spark: SparkSession, arguments: argparse.Namespace) -> None:
    reports = explore(spark, arguments.roots, arguments.output, arguments.keywords)
    for name, report in reports.items():
        _show_table(f"{current_path(spark, arguments.output)}/{name}", report)


def _run_consolidate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = ConsolidatedTable(spark, arguments.output)
    table.load(
        load_datasets(data_files(list_files(spark, arguments.roots))),
        arguments.with_extras,
    )
    _show_table("skipped files", table.skipped())


def _run_prepare(spark: SparkSession, arguments: argparse.Namespace) -> None:
    prepare(arguments.raw, arguments.output, **_preparation_options(arguments))
    for name in ("ranges", "outliers", "splits", "correlations", "summary"):
        path = f"{current_path(spark, arguments.output)}/reports/{name}"
        _show_table(path, spark.read.parquet(path))


def _run_prepare_each(spark: SparkSession, arguments: argparse.Namespace) -> None:
    prepare_each(
        load_datasets(data_files(list_files(spark, arguments.roots))), arguments.output
    )
    _show_table(
        "skipped files",
        spark.read.parquet(f"{current_path(spark, arguments.output)}/skipped"),
    )


def _run_train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = training.train(
        spark,
        arguments.data_dir,
        arguments.output or arguments.data_dir,
        arguments.run_name,
        arguments.options,
        file_prefix=arguments.file_prefix,
    )
    _show_table(f"run {result.run_id}", result.record())


def _run_prepare_and_train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    raw_df = read_raw(spark, arguments.raw)
    result = training.prepare_and_train(
        raw_df,
        arguments.output,
        arguments.run_name,
        arguments.options,
        **_preparation_options(arguments),
    )
    _show_table(f"run {result.run_id}", result.record())


def _run_score(spark: SparkSession, arguments: argparse.Namespace) -> None:
    model = load_risk_model(spark, arguments.model)
    forms = read_dataset(spark, arguments.forms, model.preparation.recipe.key)
    _show_table("scores", score_forms(forms, model, arguments.output))


def _preparation_options(arguments: argparse.Namespace) -> dict:
    return {
        name: getattr(arguments, name) for name in ("fit_on", "test_share", "ignore")
    }


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.orderBy(*df.columns[:3]).show(truncate=100)


def _build_parser() -> argparse.ArgumentParser:
    roots_parser = argparse.ArgumentParser(add_help=False)
    roots_parser.add_argument("roots", nargs="+", help="folders to search at any depth")

    prepare_parser = argparse.ArgumentParser(add_help=False)
    prepare_parser.add_argument(
        "raw", help="a CSV, workbook or Parquet dataset, or the output of consolidate"
    )
    prepare_parser.add_argument(
        "--fit_on",
        choices=("all", "train"),
        default="all",
        help="rows to fit the features on",
    )
    prepare_parser.add_argument(
        "--test_share", type=float, default=0.2, help="default: %(default)s"
    )
    prepare_parser.add_argument(
        "--ignore", nargs="*", default=(), help="numeric columns that are no features"
    )

    train_parser = argparse.ArgumentParser(add_help=False)
    train_parser.add_argument(
        "--run_name", default=training.DEFAULT_RUN_NAME, help="default: %(default)s"
    )
    for field in fields(TrainingOptions):
        train_parser.add_argument(
            f"--{field.name}", help=f"default: {str(field.default).strip('()')}"
        )

    parser = argparse.ArgumentParser(prog="riskloom")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job, parents: list, description: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=description, description=description
        )
        command.add_argument(
            "--output",
            required=job is not _run_train,
            help="the folder to publish into",
        )
        command.set_defaults(job=job)
        return command

    command = add_command(
        "explore", _run_explore, [roots_parser], "find datasets and profile them"
    )
    command.add_argument("--keywords", nargs="*", default=screening.DATASET_KEYWORDS)
    command = add_command(
        "consolidate",
        _run_consolidate,
        [roots_parser],
        "merge datasets into one raw table",
    )
    command.add_argument(
        "--with_extras",
        action="store_true",
        help="keep their other numeric columns too",
    )
    add_command(
        "prepare-each",
        _run_prepare_each,
        [roots_parser],
        "prepare and split every suitable dataset by itself",
    )
    add_command(
        "prepare",
        _run_prepare,
        [prepare_parser],
        "turn a raw table into train and test files",
    )
    command = add_command(
        "train",
        _run_train,
        [train_parser],
        "train, evaluate, record and save a network",
    )
    command.add_argument(
        "--data_dir", required=True, help="the splits' folder; also the default output"
    )
    command.add_argument(
        "--file_prefix", default="", help="what precedes train.csv and test.csv"
    )
    add_command(
        "prepare-and-train",
        _run_prepare_and_train,
        [prepare_parser, train_parser],
        "run prepare and then train",
    )
    command = add_command("score", _run_score, [], "score new forms with a saved model")
    command.add_argument("forms", help="a CSV, workbook or Parquet dataset")
    command.add_argument(
        "--model", required=True, help="the folder 'model' in a training job's output"
    )
    return parser
