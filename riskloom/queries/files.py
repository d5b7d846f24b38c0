"""Queries on ``data_files``, the table of files in the mounted directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.operators import dataset_reports
from riskloom.operators.profiling import STATISTICS
from riskloom.plans.consolidation import ConsolidatedTable
from riskloom.plans.dataset_preparation import prepare_each
from riskloom.plans.exploration import explore
from riskloom.runtime import run_concurrently, work_folder
from riskloom.screening import (
    DATA_ROOTS,
    DATASET_KEYWORDS,
    LABEL,
    LABEL_KEYWORDS,
    MEASURES,
)
from riskloom.sources import catalog
from riskloom.sources.datasets import Datasets, load_datasets
from riskloom.sources.tables import read_table


def _load_datasets(spark: SparkSession, tables: str) -> Datasets:
    return load_datasets(
        catalog.data_files(read_table(spark, tables, "data_files"), DATA_ROOTS)
    )


def _explore(
    spark: SparkSession, tables: str, keywords: Sequence[str]
) -> dict[str, DataFrame]:
    files_df = read_table(spark, tables, "data_files")
    return explore(
        spark, DATA_ROOTS, work_folder(spark, "exploration"), keywords, files=files_df
    )


def _read_cells(spark: SparkSession, tables: str, file_format: str) -> DataFrame:
    files_df = catalog.data_files(read_table(spark, tables, "data_files"))
    datasets = load_datasets(files_df.filter(col("file_format") == file_format))
    errors_path = work_folder(spark, "unread")
    return run_concurrently(
        spark, lambda: datasets.cells, lambda: datasets.report_losses(errors_path)
    )[0]


def find_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """List the data files under the root directories, flagging those selected for exploration."""
    files_df = read_table(spark, tables, "data_files")
    return catalog.find_datasets(spark, DATA_ROOTS, DATASET_KEYWORDS, files_df).select(
        "path", "file_name", "file_format", "n_bytes", "matched", "selected"
    )


def profile_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Run the exploration job and return the column profiles of all matching files."""
    return _explore(spark, tables, DATASET_KEYWORDS)["profiles"].select(
        "path",
        "column_no",
        "readable",
        "column_name",
        "column_type",
        "n_rows",
        "n_missing",
        *STATISTICS,
    )


def preview_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Preview every data file by running the exploration job without keywords."""
    return _explore(spark, tables, keywords=())["previews"]


def read_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Read typed cell values from all CSV files, in any directory."""
    return _read_cells(spark, tables, "csv")


def read_excel_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Read typed cell values from the first sheet of each Excel workbook, in any directory."""
    return _read_cells(spark, tables, "xlsx")


def read_parquet_files(spark: SparkSession, tables: str) -> DataFrame:
    """Read typed cell values from all Parquet files, in any directory, using per-file schemas."""
    return _read_cells(spark, tables, "parquet")


def dataset_class_distributions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the class distribution of each dataset's inferred label column."""
    return dataset_reports.class_distributions(
        _load_datasets(spark, tables), LABEL_KEYWORDS
    )


def dataset_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation matrix of each dataset."""
    return dataset_reports.correlations(_load_datasets(spark, tables))


def dataset_text_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count, distinct count and mode of each dataset's text and boolean columns."""
    return dataset_reports.text_profiles(_load_datasets(spark, tables))


def check_dataset_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each dataset's schema for preparation and report the reason for any failure."""
    return dataset_reports.schema_verdicts(
        _load_datasets(spark, tables), MEASURES, LABEL
    )


def consolidate_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all datasets with the required raw columns into one table and read it back."""
    table = ConsolidatedTable(spark, work_folder(spark, "consolidated"))
    table.load(_load_datasets(spark, tables))
    return table.rows()


def prepare_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare and split each eligible dataset independently, keeping its extra numeric columns."""
    return prepare_each(_load_datasets(spark, tables), work_folder(spark, "prepared"))
