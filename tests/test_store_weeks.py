"""Headcount forecasts from last year's sales and staff."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffcast.plans import store_weeks

ROWS = "source_file string, sheet_row int, store_id int, week_date date, year int, month int, week int, ft_count int, pt_count int"
PANEL = "store_id int, week_date date, sales_total double, ft_count int, pt_count int"


@pytest.fixture(scope="module")
def weeks():
    """Two stores over two years; part-time staff follows the sales of a year before."""
    rows, panel = [], []
    for store in (1, 2):
        for i in range(104):
            day = dt.date(2015, 1, 5) + dt.timedelta(weeks=i)
            takings = 1000.0 * store + 37.0 * (i * i % 53)
            panel.append((store, day, takings, 5 + i % 3, 10 + i % 7))
            before = 1000 * store + 37 * ((i - 52) ** 2 % 53)
            rows.append(("a", i + store * 200, store, day, day.year, day.month, day.isocalendar()[1], 5, before))
    return rows, panel


def test_forecast_from_last_year(spark, weeks):
    rows, panel = weeks
    found = store_weeks.forecast_from_last_year(spark.createDataFrame(rows, ROWS), spark.createDataFrame(panel, PANEL)).collect()
    season = [r for r in rows if r[4] == 2016 and r[5] >= 9]
    assert len(found) == 2 * len(season)
    assert all(r.prediction == pytest.approx(r.actual, abs=1e-3) for r in found)


def test_forecast_without_a_year_before(spark, weeks):
    rows, panel = weeks
    late = spark.createDataFrame(panel, PANEL).where(F.col("week_date") >= "2016-01-01")
    found = store_weeks.forecast_from_last_year(spark.createDataFrame(rows, ROWS), late).collect()
    assert found and all(r.prediction is None and r.sales_last_year is None for r in found)
