"""Forecasts of a season that has no rows yet, and how far past forecasts could be trusted."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.keys import calendar_parts
from staffcast.operators import metrics, splits
from staffcast.plans import staffing
from staffcast.session import cut_lineage, write_result

MODELS = {"knn": staffing.knn_forecast, "linear": staffing.linear_forecast, "mean": staffing.mean_forecast}
# The k-NN forecast needs so many training rows.
LEAST_TRAINING_ROWS = 7
# 52 weeks: the same weekday a year later.
YEAR_DAYS = 364
MONTHS_AT_ONCE = 4


def best_models(split: DataFrame) -> dict[str, str]:
    """The model with the least RMSE on the test rows of ``split``, for each target."""
    forecasts = reduce(DataFrame.unionByName, [forecast(split) for forecast in MODELS.values()])
    ranked = metrics.rank_models(metrics.regression_metrics(forecasts, ["model", "target"]), ["target"])
    return {row.target: row.model for row in ranked.where("is_best").collect()}


def forecast_next_season(spark: SparkSession, data_dir: str, year: int = 2018, from_month: int = 9,
                         out_dir: str | None = None) -> DataFrame:
    """FT and PT headcount of the season of ``year`` that starts in ``from_month``,
    written as table ``next_season``.

    The season two years earlier is held out to choose a model per target, which is then
    fitted on all rows.  Store-weeks and hours are those of the season one year earlier, moved
    by 52 weeks.  Without rows of that season the result is empty; without any row of the
    held-out season no model can be chosen, which raises ``ValueError``.
    """
    rows = cut_lineage(staffing.model_rows(staffing.clean_extracts(spark, data_dir)))
    chosen = best_models(rows.withColumn("is_test", splits.season_flag(year - 2, from_month)))
    if not chosen:
        raise ValueError(f"no rows of the season of {year - 2} to choose a model by")
    moved = rows.where(splits.season_flag(year - 1, from_month)).withColumn("week_date", F.date_add("week_date", YEAR_DAYS))
    parts = {name: part.cast(rows.schema[name].dataType) for name, part in calendar_parts("week_date").items() if name in rows.columns}
    coming = moved.withColumns(parts).withColumn("is_test", F.lit(True))
    split = cut_lineage(rows.withColumn("is_test", F.lit(False)).unionByName(coming))
    forecasts = [
        MODELS[model](split).where(F.col("target").isin([t for t, m in chosen.items() if m == model]))
        for model in sorted(set(chosen.values()))
    ]
    return write_result(reduce(DataFrame.unionByName, forecasts).drop("actual"), "next_season", out_dir)


def walk_forward_backtest(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """Errors and ranks of the models for each month from ``since`` on, when fitted only on
    the weeks before it.

    Months without rows, or with fewer than ``LEAST_TRAINING_ROWS`` rows before them, are left out.
    """
    rows = cut_lineage(staffing.model_rows(staffing.clean_extracts(spark, data_dir))
                       .withColumn("month_start", F.trunc("week_date", "month")))
    # One number per calendar month reaches the driver.
    counts = sorted(tuple(row) for row in rows.groupBy("month_start").count().collect())
    before = {month: sum(n for earlier, n in counts if earlier < month) for month, _ in counts}

    def measure(month: dt.date) -> DataFrame:
        split = rows.where(F.col("month_start") <= F.lit(month)).withColumn("is_test", F.col("month_start") == F.lit(month))
        forecasts = reduce(DataFrame.unionByName, [forecast(split) for forecast in MODELS.values()])
        errors = metrics.regression_metrics(forecasts, ["model", "target"])
        return cut_lineage(errors.select(
            F.lit(month).alias("month_start"), "model", "target", F.lit(before[month]).cast("long").alias("n_train"),
            F.col("n").alias("n_test"), "mse", "rmse", "mae",
        ))

    months = [month for month, n in before.items() if month >= since and n >= LEAST_TRAINING_ROWS]
    with ThreadPoolExecutor(max_workers=MONTHS_AT_ONCE) as pool:
        measured = list(pool.map(measure, months))
    schema = "month_start date, model string, target string, n_train long, n_test long, mse double, rmse double, mae double"
    errors = reduce(DataFrame.unionByName, measured, spark.createDataFrame([], schema))
    return metrics.rank_models(errors, ["month_start", "target"]).drop("is_best")
