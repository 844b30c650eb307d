"""Table jobs over the staffing feeds: parsing, history, splits, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions import parse_date_key, parse_store_id
from staffcast.operators import history, splits
from staffcast.plans.ingest import clean_staffing_weeks
from staffcast.plans.staffing import FEATURES, ROW_KEY, SEASON_FROM_MONTH, SEASON_YEAR, TARGETS, clean_extracts
from staffcast.sources.tables import read_table


def parse_store_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw store code with its parsed store id."""
    codes = read_table(spark, data_dir, "staffing_weeks").select("store_code").distinct()
    return codes.select("store_code", parse_store_id("store_code").alias("store_id"))


def parse_date_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct week key with its date and whether it is a real date."""
    keys = read_table(spark, data_dir, "staffing_weeks").select("week_key").where(F.col("week_key").isNotNull()).distinct()
    d = parse_date_key("week_key")
    return keys.select("week_key", d.alias("week_date"), d.isNotNull().alias("valid"))


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys, model features and both targets of clean workbook rows."""
    return clean_extracts(spark, data_dir).select(*ROW_KEY, *FEATURES, *TARGETS.values())


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per store and whether it has the history to be modelled."""
    return history.store_row_counts(clean_extracts(spark, data_dir))


def distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with season presence and their first and last week."""
    return history.distinct_stores(clean_extracts(spark, data_dir), year=SEASON_YEAR, from_month=SEASON_FROM_MONTH)


def filter_min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of stores with at least 22 rows."""
    return history.filter_min_history(clean_extracts(spark, data_dir))


def history_quantile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first quartile of rows per store."""
    return history.history_quantile_threshold(history.store_row_counts(clean_extracts(spark, data_dir)))


def history_quantile_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate first quartile of rows per store (rank error 1e-4)."""
    return history.history_quantile_threshold_approx(history.store_row_counts(clean_extracts(spark, data_dir)))


def sample_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stores picked by seeded hash among stores with enough history."""
    return splits.sample_stores(history.filter_min_history(clean_extracts(spark, data_dir)), n=5, seed=42)


def holdout_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season rows of stores with enough history."""
    return splits.holdout_test_rows(filter_min_history(spark, data_dir), SEASON_YEAR, SEASON_FROM_MONTH)


def holdout_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows outside the season, later weeks included."""
    return splits.holdout_train_rows(filter_min_history(spark, data_dir), SEASON_YEAR, SEASON_FROM_MONTH)


def holdout_train_rows_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose week starts before the season."""
    return splits.holdout_train_rows(filter_min_history(spark, data_dir), SEASON_YEAR, SEASON_FROM_MONTH, past_only=True)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weekly staffing rows with a repeatable 80/20 ``is_test`` flag."""
    return splits.split_random(clean_staffing_weeks(spark, data_dir), 0.2, seed=42)
