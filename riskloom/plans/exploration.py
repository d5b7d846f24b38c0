"""Exploration job: discover and profile the datasets under a set of root directories."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom import screening
from riskloom.operators import dataset_reports
from riskloom.runtime import run_concurrently
from riskloom.sources.catalog import find_datasets
from riskloom.sources.datasets import load_datasets
from riskloom.sources.versions import VersionedFolder

PROFILE_ROWS = 5
PREVIEW_ROWS = 3


def explore(
    spark: SparkSession,
    roots: Sequence[str],
    output_path: str,
    keywords: Sequence[str] = screening.DATASET_KEYWORDS,
    label_keywords: Sequence[str] = screening.LABEL_KEYWORDS,
    files: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Publish report tables under ``output_path`` and return them keyed by name.

    Files whose name contains a keyword are profiled in ``previews``, ``profiles``, ``texts``,
    ``classes`` and ``correlations``. If none match, every data file gets a short preview instead.
    In both cases, the ``files`` and ``columns`` reports list what was discovered, and ``errors``
    lists anything that could not be fully read.

    ``roots`` are filesystem directories, or paths in the ``files`` DataFrame if one is provided.
    """
    catalog = find_datasets(spark, roots, keywords, files)
    datasets = load_datasets(catalog.filter("selected"))
    columns_df = datasets.columns
    report_builders = {
        "files": lambda: catalog.select("path", "file_format", "matched", "selected"),
        "columns": lambda: columns_df,
        "errors": lambda: datasets.losses,
        "previews": lambda: dataset_reports.previews(datasets, PREVIEW_ROWS),
    }
    if not catalog.filter("matched").isEmpty():
        report_builders |= {
            "previews": lambda: dataset_reports.previews(datasets, PROFILE_ROWS),
            "profiles": lambda: dataset_reports.column_profiles(datasets),
            "texts": lambda: dataset_reports.text_profiles(datasets),
            "classes": lambda: dataset_reports.class_distributions(
                datasets, label_keywords
            ),
            "correlations": lambda: dataset_reports.correlations(datasets),
        }

    def write_report(builder: Callable[[], DataFrame], path: str) -> DataFrame:
        report_df = builder()
        report_df.write.parquet(path)
        return spark.read.schema(report_df.schema).parquet(path)

    with VersionedFolder(spark, output_path).publish() as version:
        write_tasks = [
            partial(write_report, builder, f"{version.path}/{name}")
            for name, builder in report_builders.items()
        ]
        return dict(zip(report_builders, run_concurrently(spark, *write_tasks)))
