"""Sales and staffing side by side, per store and week.

The till feed and the yearly staffing workbooks meet in one panel.  From it come a
profile of each store's year and a headcount forecast that needs no schedule; beside
it stand a hiring plan for the season and a comparison of the two staffing sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.functions import parse_date_key
from staffcast.operators import linear, splits
from staffcast.plans import ingest, sales, staffing
from staffcast.session import cut_lineage, write_result

STORE_WEEK = ["store_id", "week_date"]
SEASON_START = dt.date(staffing.SEASON_YEAR, staffing.SEASON_FROM_MONTH, 1)
# 52 weeks: the same weekday a year earlier.
YEAR_DAYS = 364
LAST_YEAR = ["sales_last_year", "ft_last_year", "pt_last_year"]


def _exact_sum(col: str) -> Column:
    """A sum that does not depend on the order of rows."""
    return F.sum(F.col(col).cast("decimal(38,6)")).cast("double")


def weekly_sales(totals: DataFrame) -> DataFrame:
    """Daily store totals summed per week, which starts on Monday; days without a real date are left out."""
    days = totals.withColumn("week_date", F.trunc(parse_date_key("day_key"), "week")).where("week_date is not null")
    return days.groupBy(*STORE_WEEK).agg(_exact_sum("sales_total").alias("sales_total"), F.count("*").alias("sales_days"))


def latest_staffing(clean: DataFrame) -> DataFrame:
    """One row per store and week: that of the last workbook and, in it, the last sheet row."""
    values = F.struct("demand_hrs", "sched_hrs", "ft_count", "pt_count")
    last = clean.groupBy(*STORE_WEEK).agg(F.max_by(values, F.struct("source_file", "sheet_row")).alias("last"))
    return last.select(*STORE_WEEK, "last.*")


def join_panel(totals: DataFrame, clean: DataFrame) -> DataFrame:
    """Weekly sales beside hours and headcount, for every store-week that either side has."""
    both = weekly_sales(totals).join(latest_staffing(clean), STORE_WEEK, "full")
    return both.select(
        *STORE_WEEK, "sales_total", "sales_days", "demand_hrs", "sched_hrs", "ft_count", "pt_count",
        F.try_divide("sales_total", "sched_hrs").alias("sales_per_hour"),
    )


def store_week_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales, hours and headcount of each store and week, written as table ``store_weeks``."""
    panel = join_panel(sales.store_daily_totals(spark, data_dir), staffing.clean_extracts(spark, data_dir))
    return write_result(panel, "store_weeks", out_dir)


def seasonal_profile(panel: DataFrame) -> DataFrame:
    """Means per store and month, and how they compare with the store's mean week of that year.

    Sums and counts per month are enough for both means, so weeks are shuffled once.
    """
    parts = {"sales": "sales_total", "ft": "ft_count", "pt": "pt_count"}
    monthly = panel.groupBy("store_id", F.year("week_date").alias("year"), F.month("week_date").alias("month")).agg(
        *[_exact_sum(col).alias(f"{name}_sum") for name, col in parts.items()],
        *[F.count(col).alias(f"{name}_n") for name, col in parts.items()],
    )
    of_year = Window.partitionBy("store_id", "year")
    means = {f"{name}_mean": F.try_divide(f"{name}_sum", f"{name}_n") for name in parts}
    yearly = {
        f"{name}_year": F.try_divide(F.sum(f"{name}_sum").over(of_year), F.sum(f"{name}_n").over(of_year)) for name in parts
    }
    return monthly.withColumns(means | yearly).select(
        "store_id", "year", "month", *means,
        *[F.try_divide(f"{name}_mean", f"{name}_year").alias(f"{name}_index") for name in parts],
        F.try_divide("ft_mean", "pt_mean").alias("ft_per_pt"),
    )


def seasonal_staffing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each store's staff follows its sales through the year."""
    panel = join_panel(sales.store_daily_totals(spark, data_dir), staffing.clean_extracts(spark, data_dir))
    return seasonal_profile(panel)


def plan_hires(forecast: DataFrame, rows: DataFrame, start: dt.date = SEASON_START) -> DataFrame:
    """Staff to hire per store and target: the forecast's peak beyond the last headcount before ``start``."""
    order = F.struct("week_date", "source_file", "sheet_row")
    counts = F.map_from_arrays(
        F.array(*[F.lit(t) for t in staffing.TARGETS]), F.array(*[F.col(c) for c in staffing.TARGETS.values()])
    )
    before = rows.where(F.col("week_date") < F.lit(start)).groupBy("store_id").agg(F.max_by(counts, order).alias("counts"))
    before = before.select("store_id", F.explode("counts").alias("target", "staff_before"))
    # Negating the headcount puts the greatest first and, among equals, the earliest week.
    peak = F.min(F.struct((-F.col("prediction_trunc")).alias("less"), "week_date")).alias("peak")
    peaks = forecast.groupBy("store_id", "target").agg(peak)
    known = F.coalesce("staff_before", F.lit(0)).cast("int")
    return peaks.join(before, ["store_id", "target"], "left").select(
        "store_id", "target", known.alias("staff_before"), (-F.col("peak.less")).alias("staff_peak"),
        F.col("peak.week_date").alias("peak_week"), F.greatest(-F.col("peak.less") - known, F.lit(0)).alias("hires"),
    )


def holiday_hiring_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff that each store must hire for the season, by a forecast from earlier weeks only."""
    split = staffing.prepared_split(spark, data_dir)
    forecast = staffing.knn_forecast(split, train_filter=F.col("week_date") < F.lit(SEASON_START))
    return plan_hires(forecast, split)


def compare_sources(feed: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Store-weeks of both staffing sources, with their headcounts and whether they agree.

    A source's repeated rows count once; corrected ones, which carry no order, are averaged.
    """
    def means(rows: DataFrame, source: str) -> DataFrame:
        return rows.groupBy(*STORE_WEEK).agg(
            F.lit(True).alias(f"in_{source}"),
            *[F.expr(f"avg(distinct {col})").alias(f"{name}_{source}") for name, col in staffing.TARGETS.items()],
        )

    both = means(feed, "feed").join(means(workbooks, "workbooks"), STORE_WEEK, "full")
    known = {f"in_{source}": F.coalesce(f"in_{source}", F.lit(False)) for source in ("feed", "workbooks")}
    same = [F.col(f"{name}_feed").eqNullSafe(F.col(f"{name}_workbooks")) for name in staffing.TARGETS]
    return both.withColumns(known).select(
        *STORE_WEEK, *known, "ft_feed", "ft_workbooks", "pt_feed", "pt_workbooks",
        (F.col("in_feed") & F.col("in_workbooks") & same[0] & same[1]).alias("agrees"),
    )


def reconcile_staffing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the weekly feed and the yearly workbooks lack store-weeks or disagree."""
    return compare_sources(ingest.clean_staffing_weeks(spark, data_dir), staffing.clean_extracts(spark, data_dir))


def forecast_from_last_year(rows: DataFrame, panel: DataFrame, start: dt.date = SEASON_START) -> DataFrame:
    """Least-squares headcount of the rows from ``start`` to the end of its year.

    The features are month, week, and the store's sales and staff 52 weeks before, so no schedule is
    needed.  Rows that lack one get no prediction, nor does any row if no earlier one has them all.
    """
    last_year = panel.select(
        "store_id", F.date_add("week_date", YEAR_DAYS).alias("week_date"),
        *[F.col(c).alias(name) for c, name in zip(("sales_total", "ft_count", "pt_count"), LAST_YEAR, strict=True)],
    )
    rows = cut_lineage(rows.join(last_year, STORE_WEEK, "left"))
    features = ["month", "week", *LAST_YEAR]
    train = rows.where(F.col("week_date") < F.lit(start)).dropna(subset=features)
    targets = staffing.TARGETS
    models = {} if train.isEmpty() else linear.fit_least_squares(train, features, list(targets.values()))
    each = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("target"), F.col("sales_last_year"), F.col(f"{name}_last_year").alias("staff_last_year"),
            F.col(col).cast("int").alias("actual"),
            (models[col].predict() if models else F.lit(None).cast("double")).alias("prediction"),
        )
        for name, col in targets.items()
    ]))
    season = rows.where(splits.season_flag(start.year, start.month))
    return season.select(*staffing.ROW_KEY, *STORE_WEEK, each.alias("each")).select(*staffing.ROW_KEY, *STORE_WEEK, "each.*")


def preseason_headcount_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season headcount from last year's sales and staff, written as table ``preseason_forecast``."""
    clean = cut_lineage(staffing.clean_extracts(spark, data_dir))
    panel = join_panel(sales.store_daily_totals(spark, data_dir), clean)
    return write_result(forecast_from_last_year(staffing.model_rows(clean), panel), "preseason_forecast", out_dir)
