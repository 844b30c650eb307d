"""Operators over the daily till takings feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions import parse_date_key
from staffcast.operators.joins import bounded_broadcast

REGISTER_KEY = ["store_id", "register_no", "day_key"]


def sales_zero_rows(df: DataFrame, col: str = "sales") -> DataFrame:
    """Rows whose takings are exactly zero (0.0 or -0.0); nulls are not zero."""
    return df.where(F.col(col) == 0)


def drop_zero_sales(df: DataFrame, col: str = "sales") -> DataFrame:
    """Distinct rows without zero takings: the set difference of the feed and
    its zero rows.  Null and negative takings stay; repeats collapse to one.

    Catalyst turns this into one scan, a filter and a hash aggregate with a
    map-side partial step, so duplicated rows are combined before the shuffle.
    """
    return df.where(~F.col(col).eqNullSafe(0)).distinct()


def impute_zero_sales(df: DataFrame, col: str = "sales", key: str = "store_id") -> DataFrame:
    """Replace zero takings with the store's mean non-null, non-zero takings.

    The mean is a per-store partial aggregate joined back on the store key,
    broadcast when the store count proves it small, so a dominant store's rows
    are never gathered in one task.  Stores without such rows keep their zeros.
    """
    means = bounded_broadcast(
        df.where(F.col(col).isNotNull() & (F.col(col) != 0))
        .groupBy(key)
        .agg(F.avg(col).alias("_mean_sales"))
    )
    joined = df.join(means, key, "left")
    is_zero = F.coalesce(F.col(col) == 0, F.lit(False)) & F.col("_mean_sales").isNotNull()
    out = joined.withColumn("imputed", is_zero).withColumn(
        col, F.when(is_zero, F.col("_mean_sales")).otherwise(F.col(col))
    )
    return out.select(*df.columns, "imputed")


def filter_date_range(df: DataFrame, start: dt.date, end: dt.date, key: str = "day_key") -> DataFrame:
    """Rows whose ``yyyyMMdd`` key is a real date within [start, end].

    The integer range on the raw key is pushed down to the Parquet scan;
    the date check then rejects keys that are no real dates.
    """
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    d = parse_date_key(key)
    return df.where(F.col(key).between(lo, hi)).where(d.between(F.lit(start), F.lit(end)))


def version_order() -> "F.Column":
    """Ordering that picks the current version of a register-day row: latest
    arrival, then greatest takings, then greatest (year, month, week); a null
    ranks lowest (struct comparison puts null fields first)."""
    return F.struct(
        F.col("loaded_at"), F.col("sales"), F.col("year"), F.col("month"), F.col("week")
    )


def latest_register_rows(df: DataFrame) -> DataFrame:
    """The current row per (store, register, day) with its version count.

    ``max_by`` is a partial aggregate, so the shuffle carries one candidate
    per key and map task however many versions or repeats a key has.
    """
    row = F.struct(*[F.col(c) for c in ("year", "month", "week", "sales", "loaded_at")])
    agg = df.groupBy(*REGISTER_KEY).agg(
        F.max_by(row, version_order()).alias("_row"),
        F.count_distinct("loaded_at").cast("int").alias("versions"),
    )
    return agg.select(*REGISTER_KEY, "_row.*", "versions")


def daily_totals(current: DataFrame) -> DataFrame:
    """Per (store, day) totals over the current register rows.

    Takings are summed as exact decimals (to a millionth) and converted back,
    so a total does not depend on the order rows arrive or are partitioned in.
    """
    return current.groupBy("store_id", "day_key").agg(
        F.sum(F.col("sales").cast("decimal(38,6)")).cast("double").alias("sales_total"),
        F.count(F.lit(1)).alias("registers"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def store_daily_totals(df: DataFrame) -> DataFrame:
    """Each store's takings per trading day over its registers' current rows."""
    return daily_totals(latest_register_rows(df))


def approx_store_count(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, a HyperLogLog++ estimate of distinct stores (relative standard
    deviation ``rsd``) and the exact row count."""
    return (
        df.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.approx_count_distinct("store_id", rsd).cast("bigint").alias("stores"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
