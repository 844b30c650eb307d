"""Streaming jobs over a folder holding the sales feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staffcast.session import scratch_path
from staffcast.streaming import current_register_rows, current_store_totals, run_sales_stream


def _run(spark: SparkSession, data_dir: str) -> str:
    out_dir = scratch_path(spark, "sales_stream_out")
    # The table is one file or a folder of files; as a pattern, a stream reads either.
    feed = os.path.join(data_dir, "daily_sales[.]parquet")
    run_sales_stream(spark, feed, out_dir, scratch_path(spark, "sales_stream_state"), file_glob="*.parquet")
    return out_dir


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current register-day table kept from the sales feed read as a stream."""
    return current_register_rows(spark, _run(spark, data_dir))


def stream_store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and day totals kept from the sales feed read as a stream."""
    return current_store_totals(spark, _run(spark, data_dir))
