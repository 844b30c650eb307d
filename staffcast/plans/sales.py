"""Jobs over the daily sales feed: cleaning, windows, totals and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions import calendar_parts, parse_date_key
from staffcast.operators import sales, splits
from staffcast.sources.tables import read_table

SALES_COLUMNS = ["store_id", "year", "month", "week", "day_key", "sales", "register_no"]


def sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_sales")


def sales_zero_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose takings are exactly zero."""
    return sales.sales_zero_rows(sales_feed(spark, data_dir))


def drop_zero_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales rows (arrival time ignored) without zero takings."""
    return sales.drop_zero_sales(sales_feed(spark, data_dir).select(*SALES_COLUMNS))


def impute_zero_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero takings replaced by the store's mean non-zero takings."""
    return sales.impute_zero_sales(sales_feed(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows of the January-May 2017 reporting window."""
    return sales.filter_date_range(sales_feed(spark, data_dir), dt.date(2017, 1, 1), dt.date(2017, 5, 31))


def split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales rows of 2016 (training) and 2017 (test)."""
    return splits.split_by_year(drop_zero_sales(spark, data_dir))


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day, totals over each register's current row."""
    return sales.store_daily_totals(sales_feed(spark, data_dir))


def approx_store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, estimated distinct stores and exact rows."""
    return sales.approx_store_count(sales_feed(spark, data_dir))


def add_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of every distinct real trading-day key."""
    keys = sales_feed(spark, data_dir).select("day_key").where(F.col("day_key").isNotNull()).distinct()
    d = parse_date_key("day_key")
    cal = calendar_parts("day_date")
    return keys.select("day_key", d.alias("day_date")).where(F.col("day_date").isNotNull()).select(
        "day_key", "day_date", *[cal[p].alias(p) for p in ("year", "month", "week", "day_of_month")]
    )
