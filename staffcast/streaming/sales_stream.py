"""Keep a current sales table and running daily totals from the sales feed.

The feed is read as a file stream.  Late rows are never dropped, so what the
stream remembers grows with the feed; it is kept in tables, not in the memory
of the streaming state.  Each micro-batch goes to ``foreachBatch``, which

1. writes the batch's best row per (store, register, day, arrival time) to the
   register log under ``(day_month, batch_id)``: greatest takings, then greatest
   year, month, week; nulls lowest;
2. recomputes totals for the (store, day) pairs the batch touched, reading
   only the log partitions of the months touched, and writes them to the
   totals log the same way.

Writes overwrite exactly their own ``batch_id`` partitions, so a batch
replayed after a failure rewrites the same files: no loss, no double counting.
The current register table is a view over the log: the latest version per key
and the number of distinct arrivals.  A maximum and a set union do not depend
on arrival order or batch boundaries.  Totals are those of the latest batch.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators.sales import REGISTER_KEY, daily_totals, version_order

TOTALS_KEY = ["store_id", "day_key"]
REGISTER_COLUMNS = [*REGISTER_KEY, "year", "month", "week", "sales", "loaded_at", "versions"]
# Tasks, and so files, that share the rows of one month in a batch.
PARTS_OF_MONTH = 16


def _month(col: str = "day_key"):
    return F.floor(F.col(col) / 100).cast("int")


def _by_month(df: DataFrame, key: list[str]) -> DataFrame:
    """``df`` with ``day_month``, dealt so that each month is written by a few tasks
    and rows that agree in ``key`` are in one task."""
    part = F.pmod(F.xxhash64(*key), F.lit(PARTS_OF_MONTH))
    return df.withColumn("day_month", _month()).withColumn("_part", part).repartition("day_month", "_part")


def register_versions(batch: DataFrame) -> DataFrame:
    """The best row of a batch per register-day and arrival time."""
    key = ["day_month", "_part", *REGISTER_KEY, "loaded_at"]
    best = F.max(F.struct("sales", "year", "month", "week")).alias("_row")
    return _by_month(batch, REGISTER_KEY).groupBy(*key).agg(best).select(*key, "_row.*").drop("_part")


def current_register_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current table: per register-day, its latest version and how many arrived."""
    return _current_rows(spark.read.parquet(os.path.join(out_dir, "registers")))


def _current_rows(log: DataFrame) -> DataFrame:
    """Latest version and number of arrivals per register-day; all its rows are in one task."""
    best = F.max(version_order()).alias("_row")
    arrivals = log.repartition(*REGISTER_KEY).groupBy(*REGISTER_KEY, "loaded_at").agg(best)
    latest = arrivals.groupBy(*REGISTER_KEY).agg(F.max("_row").alias("_row"), F.count("loaded_at").cast("int").alias("versions"))
    return latest.select(*REGISTER_KEY, "_row.*", "versions").select(*REGISTER_COLUMNS)


def current_store_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals: per store and day, the totals of the latest batch."""
    log = spark.read.parquet(os.path.join(out_dir, "totals"))
    cols = ["sales_total", "registers", "null_sales", "last_loaded_at"]
    latest = log.groupBy(*TOTALS_KEY).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*TOTALS_KEY, "_r.*")


def _sink(out_dir: str):
    reg_path, tot_path = os.path.join(out_dir, "registers"), os.path.join(out_dir, "totals")

    def write(df: DataFrame, batch_id: int, path: str) -> None:
        marked = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day_month", "batch_id").parquet(path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        write(register_versions(batch), batch_id, reg_path)
        log = spark.read.parquet(reg_path)
        updates = log.where(F.col("batch_id") == batch_id)
        months = [r["day_month"] for r in updates.select("day_month").distinct().collect()]
        in_months = F.coalesce(F.col("day_month").isin(*[m for m in months if m is not None]), F.lit(False))
        if None in months:  # rows without a day have a month of their own
            in_months = in_months | F.col("day_month").isNull()
        before = log.where(in_months & (F.col("batch_id") < batch_id))
        if not before.isEmpty():
            touched = updates.select(*[F.col(c).alias(f"_touched_{c}") for c in TOTALS_KEY]).distinct()
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_touched_{c}")) for c in TOTALS_KEY])
            updates = updates.unionByName(before.join(touched, same, "left_semi"))
        latest = updates.groupBy(*REGISTER_KEY).agg(F.max(F.struct("loaded_at", "sales")).alias("_r")).select(*REGISTER_KEY, "_r.*")
        write(_by_month(daily_totals(latest), TOTALS_KEY).drop("_part"), batch_id, tot_path)

    return write_batch


def run_sales_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     file_glob: str = "daily_sales*.parquet", files_per_batch: int | None = None) -> None:
    """Process every file of the feed now available under ``source``, then stop.

    Progress lives in ``checkpoint``, what was read so far in ``out_dir``; running
    again with the same folders picks up only files not yet processed.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source).schema
    reader = spark.readStream.format("parquet").schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(source).select(*REGISTER_KEY, "year", "month", "week", "sales", "loaded_at")
    query = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_sink(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
