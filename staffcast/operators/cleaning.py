"""Validation of the raw feeds into clean tables plus a quarantine.

Every input row lands in exactly one of the two outputs, so
``clean + quarantine == input`` row for row.  Nothing is deduplicated here:
repeated rows are a modelling decision, made later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions import calendar_parts, parse_date_key, parse_store_id

STAFFING_CLEAN_COLUMNS = [
    "store_id", "store_code", "week_key", "week_date", "year", "month", "week",
    "demand_hrs", "sched_hrs", "sched_eff", "ft_count", "pt_count", "fixed_hrs",
]
EXTRACTS_CLEAN_COLUMNS = ["source_file", "sheet_row"] + STAFFING_CLEAN_COLUMNS
SALES_CLEAN_COLUMNS = [
    "store_id", "register_no", "day_key", "day_date", "year", "month", "week",
    "sales", "loaded_at",
]


def check_staffing(df: DataFrame) -> DataFrame:
    """Add the parsed store id, week date and calendar parts, and a ``reason``
    column that is null for good rows, ``'store_code'`` for an unparsable code
    and ``'week_key'`` for a key that is not a real date (code wins when both fail)."""
    cal = calendar_parts("week_date")
    checked = df.withColumn("store_id", parse_store_id("store_code")).withColumn(
        "week_date", parse_date_key("week_key")
    )
    return checked.select(
        "*",
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        cal["week"].alias("week"),
        F.when(F.col("store_id").isNull(), F.lit("store_code"))
        .when(F.col("week_date").isNull(), F.lit("week_key"))
        .alias("reason"),
    )


def check_daily_sales(df: DataFrame) -> DataFrame:
    """Add ``day_date`` and a ``reason``: ``'day_key'`` when the key is no real
    date, ``'calendar'`` when year, month or week is null or disagrees with it."""
    d = parse_date_key("day_key")
    cal = calendar_parts(d)
    agrees = (
        (F.col("year") == cal["year"]) & (F.col("month") == cal["month"]) & (F.col("week") == cal["week"])
    )
    return df.select(
        "*",
        d.alias("day_date"),
        F.when(d.isNull(), F.lit("day_key"))
        .when(~F.coalesce(agrees, F.lit(False)), F.lit("calendar"))
        .alias("reason"),
    )


def split_checked(checked: DataFrame, clean_columns: list[str], raw_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Separate a checked table into (clean rows, quarantined rows with reason)."""
    clean = checked.where(F.col("reason").isNull()).select(*clean_columns)
    quarantine = checked.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")
    return clean, quarantine


def write_checked(checked: DataFrame, path: str) -> None:
    """Write clean and quarantined rows in one pass, partitioned by outcome.

    One scan of the input feeds both outputs: ``<path>/outcome=clean`` and
    ``<path>/outcome=quarantine``.
    """
    (
        checked.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(path)
    )


def union_extracts(*frames: DataFrame) -> DataFrame:
    """Stack extracts by column name (UNION ALL); a column missing from a
    frame is null for its rows and every row is kept, repeats included."""
    if not frames:
        raise ValueError("union_extracts needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
