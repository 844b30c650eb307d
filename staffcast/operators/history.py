"""Store history: row counts, the short-history cut-off and store listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.operators.joins import bounded_broadcast

MIN_HISTORY_ROWS = 22


def store_row_counts(df: DataFrame, key: str = "store_id", min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Rows per non-null store (repeats counted) and whether the store is kept."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("kept", F.col("n_rows") >= min_rows)
    )


def filter_min_history(df: DataFrame, key: str = "store_id", min_rows: int = MIN_HISTORY_ROWS) -> DataFrame:
    """Keep every row of stores with at least ``min_rows`` rows.

    Counts are a partial aggregate (one row per store leaves each map task)
    and the filter is a left-semi join against the kept stores, broadcast when
    their count proves them small, so a store holding a large share of the
    rows never lands whole in one task.
    """
    kept = bounded_broadcast(store_row_counts(df, key, min_rows).where("kept").select(key))
    return df.join(kept, key, "left_semi")


def distinct_stores(df: DataFrame, key: str = "store_id", year: int = 2016, from_month: int = 9) -> DataFrame:
    """Stores with their first and last week and whether they trade in the
    holdout season (``year``, months ``from_month`` to 12)."""
    in_season = (F.col("year") == year) & (F.col("month") >= from_month)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.coalesce(F.max(in_season), F.lit(False)).alias("in_season"),
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
        )
    )


def history_quantile_threshold(counts: DataFrame, q: float = 0.25) -> DataFrame:
    """Exact ``q`` quantile (linear interpolation) of rows per store.

    Spark's exact percentile keeps a value-to-frequency map, so its state is
    bounded by the number of distinct history lengths, not by store count.
    """
    return counts.agg(
        F.count(F.lit(1)).alias("stores"),
        F.percentile(F.col("n_rows").cast("double"), F.lit(q)).alias("q1"),
        F.min("n_rows").alias("min_rows"),
        F.max("n_rows").alias("max_rows"),
    )


def history_quantile_threshold_approx(counts: DataFrame, q: float = 0.25, accuracy: int = 10000) -> DataFrame:
    """Approximate ``q`` quantile of rows per store; rank error at most
    ``1 / accuracy`` of the store count (a mergeable sketch, one pass)."""
    return counts.agg(
        F.count(F.lit(1)).alias("stores"),
        F.percentile_approx("n_rows", q, accuracy).cast("bigint").alias("q1"),
    )
