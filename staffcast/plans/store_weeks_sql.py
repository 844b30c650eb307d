"""Reference SQL (DuckDB dialect) stating what the store-week jobs return."""

from staffcast.plans.sales_sql import INGEST_STAFFING_EXTRACTS_SQL, INGEST_STAFFING_WEEKS_SQL, STORE_DAILY_TOTALS_SQL
from staffcast.plans.staffing_sql import CLEAN_EXTRACTS_CTE, KNN_PAST_ONLY_FORECAST_SQL

# Weekly sales beside the hours and headcount of the last workbook row of each store-week.
STORE_WEEK_PANEL_SQL = """
WITH days AS (
  SELECT store_id, sales_total, CAST(date_trunc('week', try_strptime(CAST(day_key AS VARCHAR), '%Y%m%d')) AS DATE) AS week_date
  FROM (""" + STORE_DAILY_TOTALS_SQL + """) WHERE day_key BETWEEN 10000000 AND 99999999
),
s AS (
  SELECT store_id, week_date, sum(sales_total) AS sales_total, count(*) AS sales_days
  FROM days WHERE week_date IS NOT NULL GROUP BY ALL
),
h AS (
  SELECT * FROM (""" + INGEST_STAFFING_EXTRACTS_SQL + """)
  QUALIFY row_number() OVER (PARTITION BY store_id, week_date ORDER BY source_file DESC, sheet_row DESC) = 1
)
SELECT store_id, week_date, sales_total, sales_days, demand_hrs, sched_hrs, ft_count, pt_count,
       sales_total / nullif(sched_hrs, 0) AS sales_per_hour
FROM s FULL JOIN h USING (store_id, week_date)
"""

# Monthly means per store, and the same relative to the mean week of the year.
SEASONAL_STAFFING_PROFILE_SQL = """
WITH p AS (SELECT *, CAST(year(week_date) AS INTEGER) AS year, CAST(month(week_date) AS INTEGER) AS month
           FROM (""" + STORE_WEEK_PANEL_SQL + """)),
m AS (SELECT store_id, year, month, avg(sales_total) AS sales_mean, avg(ft_count) AS ft_mean, avg(pt_count) AS pt_mean
      FROM p GROUP BY ALL),
y AS (SELECT store_id, year, avg(sales_total) AS s, avg(ft_count) AS f, avg(pt_count) AS p FROM p GROUP BY ALL)
SELECT store_id, year, month, sales_mean, ft_mean, pt_mean, sales_mean / nullif(s, 0) AS sales_index,
       ft_mean / nullif(f, 0) AS ft_index, pt_mean / nullif(p, 0) AS pt_index, ft_mean / nullif(pt_mean, 0) AS ft_per_pt
FROM m JOIN y USING (store_id, year)
"""

# Peak of the forecast made from earlier weeks, less the last headcount before the season.
HOLIDAY_HIRING_PLAN_SQL = "WITH " + CLEAN_EXTRACTS_CTE + """,
b AS (SELECT * FROM model_rows WHERE week_date < DATE '2016-09-01'
      QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY week_date DESC, source_file DESC, sheet_row DESC) = 1),
f AS (SELECT * FROM (""" + KNN_PAST_ONLY_FORECAST_SQL + """)
      QUALIFY row_number() OVER (PARTITION BY store_id, target ORDER BY prediction_trunc DESC, week_date) = 1)
SELECT f.store_id, target, coalesce(CASE target WHEN 'ft' THEN b.ft_count ELSE b.pt_count END, 0) AS staff_before,
       prediction_trunc AS staff_peak, f.week_date AS peak_week, greatest(staff_peak - staff_before, 0) AS hires
FROM f LEFT JOIN b ON f.store_id = b.store_id
"""

# Headcounts of both staffing sources per store-week.
RECONCILE_STAFFING_SOURCES_SQL = """
WITH a AS (SELECT store_id, week_date, true AS here, avg(DISTINCT ft_count) AS ft, avg(DISTINCT pt_count) AS pt
           FROM (""" + INGEST_STAFFING_WEEKS_SQL + """) GROUP BY store_id, week_date),
b AS (SELECT store_id, week_date, true AS here, avg(DISTINCT ft_count) AS ft, avg(DISTINCT pt_count) AS pt
      FROM (""" + INGEST_STAFFING_EXTRACTS_SQL + """) GROUP BY store_id, week_date)
SELECT store_id, week_date, coalesce(a.here, false) AS in_feed, coalesce(b.here, false) AS in_workbooks,
       a.ft AS ft_feed, b.ft AS ft_workbooks, a.pt AS pt_feed, b.pt AS pt_workbooks,
       in_feed AND in_workbooks AND a.ft IS NOT DISTINCT FROM b.ft AND a.pt IS NOT DISTINCT FROM b.pt AS agrees
FROM a FULL JOIN b USING (store_id, week_date)
"""
