import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffcast.operators import features, history, joins, sales, splits


def test_drop_zero_sales_keeps_nulls_negatives_and_dedupes(spark):
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 0.0), (3, None), (4, -1.0), (5, -0.0)], "k int, sales double")
    got = [tuple(r) for r in sales.drop_zero_sales(df).collect()]
    assert len(got) == 3 and set(got) == {(1, 5.0), (3, None), (4, -1.0)}
    assert sales.drop_zero_sales(sales.drop_zero_sales(df)).count() == 3


def test_impute_zero_sales_uses_store_mean(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 4.0), (1, 0.0), (1, None), (2, 0.0)], "store_id int, sales double")
    got = sales.impute_zero_sales(df).orderBy("store_id", F.col("sales").asc_nulls_last()).collect()
    store1 = sorted((r["sales"], r["imputed"]) for r in got if r["store_id"] == 1 and r["sales"] is not None)
    assert store1 == [(2.0, False), (3.0, True), (4.0, False)]
    store2 = [(r["sales"], r["imputed"]) for r in got if r["store_id"] == 2]
    assert store2 == [(0.0, False)]


def test_filter_min_history_counts_rows(spark):
    rows = [(1, i) for i in range(21)] + [(2, i) for i in range(22)] + [(3, i) for i in range(23)]
    df = spark.createDataFrame(rows, "store_id int, w int")
    kept = {r["store_id"] for r in history.filter_min_history(df).select("store_id").distinct().collect()}
    assert kept == {2, 3}


def test_bounded_broadcast_broadcasts_only_below_the_bound(spark):
    rows = spark.createDataFrame([(i % 7, i) for i in range(200)], "store_id int, v int")
    stores = rows.groupBy("store_id").agg(F.max("v").alias("top"))

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = rows.join(joins.bounded_broadcast(stores, max_rows=7), "store_id")
        large = rows.join(joins.bounded_broadcast(stores, max_rows=6), "store_id")
        assert "BroadcastHashJoin" in plan(small)
        assert "BroadcastHashJoin" not in plan(large)
        assert sorted(small.collect()) == sorted(large.collect())
        assert small.count() == 200
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_index_labels_string_tie_order(spark):
    df = spark.createDataFrame([(7,), (7,), (9,), (10,), (2,)], "pt int")
    got = {r["label"]: r["label_index"] for r in features.index_labels(df, "pt").collect()}
    assert got == {7: 0.0, 10: 1.0, 2: 2.0, 9: 3.0}


def test_index_labels_over_several_ranges(spark):
    """Ties run across the ranges that separate tasks rank."""
    values = [v for v in range(200) for _ in range(1 + v % 3)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        ranked = features.index_labels(spark.createDataFrame([(v,) for v in [*values, None]], "amount int"), "amount")
        got = {r["label"]: (r["frequency"], r["label_index"]) for r in ranked.collect()}
    finally:
        spark.conf.set(coalesce, before)
    order = sorted(range(200), key=lambda v: (-(1 + v % 3), str(v)))
    assert got == {v: (1 + v % 3, float(i)) for i, v in enumerate(order)}


def test_index_categorical_features(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(Vectors.dense([v, float(i)]),) for i, v in enumerate([-1.0, 0.0, 5.0, 0.0, -1.0])]
    df = spark.createDataFrame(rows, ["features"])
    got = {(r["feature"], r["value"]): r["category"] for r in features.index_categorical_features(df, ["a", "b"]).collect()}
    assert got == {("a", 0.0): 0.0, ("a", -1.0): 1.0, ("a", 5.0): 2.0}


def test_split_random_is_partition_independent_and_splits_repeats(spark):
    rows = [(i % 50, i % 7) for i in range(20000)]
    df = spark.createDataFrame(rows, "a int, b int")
    one = splits.split_random(df.repartition(3), 0.2, seed=42).groupBy("a", "b", "is_test").count()
    two = splits.split_random(df.repartition(11).orderBy("b"), 0.2, seed=42).groupBy("a", "b", "is_test").count()
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
    share = splits.split_random(df, 0.2, seed=42).where("is_test").count() / 20000
    assert abs(share - 0.2) < 0.01
    mixed = one.groupBy("a", "b").agg(F.countDistinct("is_test").alias("n")).where("n = 2").count()
    assert mixed > 0


def test_sample_stores_returns_all_when_fewer(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (3,)], "store_id int")
    assert sorted(r[0] for r in splits.sample_stores(df, n=5).collect()) == [1, 2, 3]
    big = spark.createDataFrame([(i,) for i in range(100)], "store_id int")
    a = sorted(r[0] for r in splits.sample_stores(big.repartition(7), n=5, seed=42).collect())
    b = sorted(r[0] for r in splits.sample_stores(big.repartition(2), n=5, seed=42).collect())
    assert a == b and len(set(a)) == 5


def test_holdout_splits(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.date(2016, 8, 29), 2016, 8), (dt.date(2016, 9, 5), 2016, 9), (dt.date(2017, 1, 2), 2017, 1)],
        "week_date date, year int, month int",
    )
    assert [r[0] for r in splits.holdout_test_rows(df).collect()] == [dt.date(2016, 9, 5)]
    assert sorted(r[0] for r in splits.holdout_train_rows(df).collect()) == [dt.date(2016, 8, 29), dt.date(2017, 1, 2)]
    assert [r[0] for r in splits.holdout_train_rows(df, past_only=True).collect()] == [dt.date(2016, 8, 29)]


def test_store_daily_totals_latest_version(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2017, 1, 2, 1), dt.datetime(2017, 1, 5, 1)
    rows = [
        (1, 1, 20170101, 2017, 1, 52, 10.0, t1),
        (1, 1, 20170101, 2017, 1, 52, 12.0, t2),  # correction sent later
        (1, 1, 20170101, 2017, 1, 52, 12.0, t2),  # exact repeat
        (1, 2, 20170101, 2017, 1, 52, None, t1),
        (1, 3, 20170101, 2017, 1, 52, 0.0, t1),
    ]
    df = spark.createDataFrame(rows, "store_id int, register_no int, day_key int, year int, month int, week int, sales double, loaded_at timestamp")
    r = sales.store_daily_totals(df).first()
    assert (r["sales_total"], r["registers"], r["null_sales"], r["last_loaded_at"]) == (12.0, 3, 1, t2)
    cur = {x["register_no"]: x["versions"] for x in sales.latest_register_rows(df).collect()}
    assert cur == {1: 2, 2: 1, 3: 1}
