"""Report tables over long prediction tables: actual-versus-predicted views.

These replace the plots of a notebook workflow with the tables behind them.
Each is one grouped or windowed query; none loops over stores on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions import truncate_toward_zero
from staffcast.session import cut_lineage


def with_truncation(predictions: DataFrame) -> DataFrame:
    """Add ``prediction_trunc``: the prediction truncated toward zero."""
    return predictions.withColumn("prediction_trunc", truncate_toward_zero("prediction"))


def attach_actuals(predictions: DataFrame, actuals: DataFrame, keys: list[str], targets: dict[str, str]) -> DataFrame:
    """Join predictions to their test rows and pick each target's true value."""
    actual = None
    for name, col in targets.items():
        actual = (F.when(F.col("target") == name, F.col(col)) if actual is None else actual.when(F.col("target") == name, F.col(col)))
    # Both sides grow with the data, so neither is ever broadcast, however small its files are.
    rows = actuals.select(*keys, "store_id", "week_date", *targets.values()).hint("merge")
    return predictions.join(rows, keys, "inner").select(
        *keys, "target", "store_id", "week_date", actual.alias("actual"), "prediction"
    )


def compare_models_wide(predictions: DataFrame, keys: list[str], models: list[str]) -> DataFrame:
    """Per target, the actual beside one truncated prediction column per model.

    One grouped aggregation with a conditional column per model (a pivot with
    known values), so rows are shuffled once.
    """
    p = predictions.withColumn("_t", truncate_toward_zero("prediction"))
    return p.groupBy(*keys, "target").agg(
        F.first("store_id").alias("store_id"),
        F.first("week_date").alias("week_date"),
        F.first("actual").alias("actual"),
        *[F.max(F.when(F.col("model") == m, F.col("_t"))).alias(m) for m in models],
    )


def prediction_series(predictions: DataFrame, order: list[str]) -> DataFrame:
    """Rows numbered by ``seq`` in ascending ``order``; values stay on their row.

    A global ordering is a range-partitioned sort plus a running offset per
    partition, so numbering stays distributed: only one count per partition
    meets in a single task.  The sorted rows are checkpointed so the counts
    and the numbering see the same partitioning.
    """
    sorted_df = predictions.repartitionByRange(*order).sortWithinPartitions(*order)
    with_pid = cut_lineage(
        sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
        )
    )
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    return with_pid.join(F.broadcast(offsets), "_pid").withColumn(
        "seq", (F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_pid", "_local", "_offset")


def store_staffing_series(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Per test row and model: actual and truncated predicted FT and PT."""
    p = predictions.withColumn("_t", truncate_toward_zero("prediction"))
    is_ft, is_pt = F.col("target") == "ft", F.col("target") == "pt"
    return p.groupBy(*keys, "model").agg(
        F.first("store_id").alias("store_id"),
        F.first("week_date").alias("week_date"),
        F.max(F.when(is_ft, F.col("actual"))).alias("ft_actual"),
        F.max(F.when(is_ft, F.col("_t"))).alias("ft_pred"),
        F.max(F.when(is_pt, F.col("actual"))).alias("pt_actual"),
        F.max(F.when(is_pt, F.col("_t"))).alias("pt_pred"),
    )
