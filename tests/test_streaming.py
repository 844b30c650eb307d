import os
import tempfile

from pyspark.sql import functions as F

from staffcast.operators import sales
from staffcast.plans import streams
from staffcast.streaming import current_register_rows, current_store_totals, run_sales_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_matches_batch_across_restarts_and_orders(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "daily_sales.parquet"))
    # Rows without a store or day have totals, too.
    feed = feed.withColumn("day_key", F.when(F.col("day_key") % 50 != 7, F.col("day_key")))
    feed = feed.withColumn("store_id", F.when(F.col("register_no") != 3, F.col("store_id")))
    root = tempfile.mkdtemp(prefix="staffcast-stream-test-")
    src, out, state = (os.path.join(root, p) for p in ("src", "out", "state"))
    # Arrival in two waves, newest rows first, to exercise order independence.
    ordered = feed.withColumn("_wave", F.when(F.col("loaded_at") >= "2016-06-01", 0).otherwise(1))
    for wave in (0, 1):
        part = ordered.where(F.col("_wave") == wave).drop("_wave")
        part.repartition(3).write.parquet(os.path.join(root, f"tmp{wave}"))
        for i, f in enumerate(sorted(x for x in os.listdir(os.path.join(root, f"tmp{wave}")) if x.endswith(".parquet"))):
            os.makedirs(src, exist_ok=True)
            os.rename(os.path.join(root, f"tmp{wave}", f), os.path.join(src, f"daily_sales_w{wave}_{i}.parquet"))
        run_sales_stream(spark, src, out, state, files_per_batch=1)
    # A rerun with nothing new changes nothing.
    run_sales_stream(spark, src, out, state, files_per_batch=1)
    want_totals = sales.store_daily_totals(feed)
    want_rows = sales.latest_register_rows(feed)
    got_rows = current_register_rows(spark, out)
    assert _same(current_store_totals(spark, out), want_totals)
    assert _same(got_rows.select(*want_rows.columns), want_rows)


def test_feed_may_be_one_file_or_a_folder_of_files(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "daily_sales.parquet"))
    folder = tempfile.mkdtemp(prefix="staffcast-stream-test-")
    feed.repartition(3).write.parquet(os.path.join(folder, "daily_sales.parquet"))
    want = sales.latest_register_rows(feed)
    for data_dir in (sf001, folder):
        assert _same(streams.stream_sales_upsert(spark, data_dir).select(*want.columns), want)
        assert _same(streams.stream_store_daily_totals(spark, data_dir), sales.store_daily_totals(feed))
