import datetime as dt

from pyspark.sql import functions as F

from staffcast.functions import calendar_parts, parse_date_key, parse_store_id, truncate_toward_zero


def test_parse_store_id(spark):
    codes = ["S0042", "s0000042", "4321", "SX", " S0042", "S", "T0001234 ", "S0000001234", None]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r["code"]: r["id"] for r in df.select("code", parse_store_id("code").alias("id")).collect()}
    assert got["S0042"] == 42 and got["s0000042"] == 42
    assert got["4321"] == 321
    assert got["SX"] is None and got[" S0042"] is None and got["S"] is None
    assert got["T0001234 "] == 1234 and got["S0000001234"] == 1234
    assert got[None] is None


def test_parse_date_key(spark):
    keys = [20160229, 20160230, 2016111, 20161305, 20160931, 20170101, None]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r["k"]: r["d"] for r in df.select("k", parse_date_key("k").alias("d")).collect()}
    assert got[20160229] == dt.date(2016, 2, 29)
    assert got[20170101] == dt.date(2017, 1, 1)
    for bad in (20160230, 2016111, 20161305, 20160931, None):
        assert got[bad] is None


def test_calendar_parts_iso_week_with_calendar_year(spark):
    days = [dt.date(2016, 1, 3), dt.date(2017, 1, 1), dt.date(2014, 12, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cal = calendar_parts("d")
    rows = df.select("d", cal["year"].alias("y"), cal["week"].alias("w"), cal["day_of_month"].alias("dom")).collect()
    got = {r["d"]: (r["y"], r["w"]) for r in rows}
    assert got[dt.date(2016, 1, 3)] == (2016, 53)
    assert got[dt.date(2017, 1, 1)] == (2017, 52)
    assert got[dt.date(2014, 12, 29)] == (2014, 1)


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (7.0,), (None,)], "p double")
    got = [r[0] for r in df.select(truncate_toward_zero("p")).collect()]
    assert got == [2, -2, 7, None]


def test_scalar_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("S0042", 20160229, 2.5)], "c string, k int, p double")
    plan = df.select(parse_store_id("c"), parse_date_key("k"), truncate_toward_zero("p"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
