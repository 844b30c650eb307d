"""Laws that must hold on messy input: nulls, repeated rows, repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from staffcast.operators import cleaning, sales, splits
from staffcast.plans import ingest, sales as sales_jobs, staffing_tables
from staffcast.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("job,table", [
    (ingest.ingest_staffing_weeks, "staffing_weeks"),
    (ingest.ingest_staffing_extracts, "staffing_extracts"),
    (ingest.ingest_daily_sales, "daily_sales"),
])
def test_clean_plus_quarantine_is_input(spark, odd, job, table):
    clean, quarantine = job(spark, odd)
    assert clean.count() + quarantine.count() == read_table(spark, odd, table).count()
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {"store_code", "week_key", "day_key", "calendar"}


def test_prefix_case_and_extra_zeros_do_not_change_store(spark, odd):
    from staffcast.functions import parse_store_id

    codes = read_table(spark, odd, "staffing_weeks").select("store_code").distinct()
    variants = codes.select(
        "store_code",
        parse_store_id("store_code").alias("id"),
        parse_store_id(F.concat(F.upper(F.substring("store_code", 1, 1)), F.lit("00"), F.substring("store_code", 2, 1 << 20))).alias("canonical"),
    ).where(F.col("id").isNotNull())
    assert variants.where(F.col("store_code").rlike("^[a-z]")).count() > 0
    assert variants.where(F.col("id") != F.col("canonical")).count() == 0


def test_daily_totals_ignore_repeats(spark, odd):
    feed = read_table(spark, odd, "daily_sales")
    assert _same(sales.store_daily_totals(feed), sales.store_daily_totals(feed.unionByName(feed)))


def test_drop_zero_sales_is_idempotent(spark, odd):
    once = sales_jobs.drop_zero_sales(spark, odd)
    assert _same(once, sales.drop_zero_sales(once))
    assert once.count() == once.distinct().count()


def test_split_random_keeps_every_row(spark, odd):
    df = staffing_tables.split_random(spark, odd)
    assert df.count() == ingest.clean_staffing_weeks(spark, odd).count()


def test_approx_store_count_within_five_percent(spark, odd):
    feed = read_table(spark, odd, "daily_sales")
    exact = {r[0]: r[1] for r in feed.where("year IS NOT NULL").groupBy("year").agg(F.countDistinct("store_id")).collect()}
    for r in sales.approx_store_count(feed).collect():
        assert abs(r["stores"] - exact[r["year"]]) <= 0.05 * exact[r["year"]]
