"""Ingest jobs: validate a raw feed, write a clean table and a quarantine.

Each job scans its feed once and writes both outputs in that one pass,
partitioned by outcome, then returns the clean table as written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators import cleaning
from staffcast.session import scratch_path
from staffcast.sources.tables import read_table


def _run(checked: DataFrame, out_dir: str, clean_columns: list[str], raw_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    cleaning.write_checked(checked, out_dir)
    spark = checked.sparkSession
    written = spark.read.parquet(out_dir)
    clean = written.where(F.col("outcome") == "clean").select(*clean_columns)
    quarantine = written.where(F.col("outcome") == "quarantine").select(*raw_columns, "reason")
    return clean, quarantine


def ingest_staffing_weeks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate the weekly staffing feed; returns (clean, quarantine) as written."""
    raw = read_table(spark, data_dir, "staffing_weeks")
    out_dir = out_dir or scratch_path(spark, "staffing_weeks_checked")
    return _run(cleaning.check_staffing(raw), out_dir, cleaning.STAFFING_CLEAN_COLUMNS, raw.columns)


def ingest_staffing_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate the stacked yearly workbooks; returns (clean, quarantine) as written."""
    raw = read_table(spark, data_dir, "staffing_extracts")
    out_dir = out_dir or scratch_path(spark, "staffing_extracts_checked")
    return _run(cleaning.check_staffing(raw), out_dir, cleaning.EXTRACTS_CLEAN_COLUMNS, raw.columns)


def ingest_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate the daily sales feed; returns (clean, quarantine) as written."""
    raw = read_table(spark, data_dir, "daily_sales")
    out_dir = out_dir or scratch_path(spark, "daily_sales_checked")
    return _run(cleaning.check_daily_sales(raw), out_dir, cleaning.SALES_CLEAN_COLUMNS, raw.columns)


def clean_staffing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated weekly staffing rows, computed lazily without writing."""
    raw = read_table(spark, data_dir, "staffing_weeks")
    clean, _ = cleaning.split_checked(cleaning.check_staffing(raw), cleaning.STAFFING_CLEAN_COLUMNS, raw.columns)
    return clean


def staffing_weeks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weekly staffing table written by the ingest job."""
    return ingest_staffing_weeks(spark, data_dir)[0]


def staffing_extracts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean workbook table written by the ingest job."""
    return ingest_staffing_extracts(spark, data_dir)[0]


def daily_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily sales table written by the ingest job."""
    return ingest_daily_sales(spark, data_dir)[0]


def write_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Run all three ingest jobs into ``out_dir``; returns the paths written."""
    paths = {}
    for name, job in (
        ("staffing_weeks", ingest_staffing_weeks),
        ("staffing_extracts", ingest_staffing_extracts),
        ("daily_sales", ingest_daily_sales),
    ):
        paths[name] = os.path.join(out_dir, name)
        job(spark, data_dir, paths[name])
    return paths
