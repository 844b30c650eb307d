"""Reference SQL (DuckDB dialect) stating what the sales and feed jobs return."""

_DATE = r"CASE WHEN {k} BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE) END"
_STORE = r"""CASE WHEN regexp_full_match(regexp_replace(substr({c}, 2), '^\s+|\s+$', '', 'g'), '[0-9]+')
  THEN TRY_CAST(regexp_replace(substr({c}, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END"""

# Sales rows with takings exactly zero.
SALES_ZERO_ROWS_SQL = "SELECT * FROM daily_sales WHERE sales = 0"

# Distinct sales rows, arrival time ignored, without zero takings.
DROP_ZERO_SALES_SQL = """
SELECT DISTINCT store_id, year, month, week, day_key, sales, register_no FROM daily_sales
WHERE sales IS DISTINCT FROM 0
"""

# Zero takings replaced by the store mean of non-null, non-zero takings.
IMPUTE_ZERO_SALES_SQL = """
WITH m AS (SELECT store_id, avg(sales) AS ms FROM daily_sales WHERE sales IS NOT NULL AND sales <> 0 GROUP BY store_id)
SELECT d.store_id, year, month, week, day_key,
       CASE WHEN sales = 0 AND ms IS NOT NULL THEN ms ELSE sales END AS sales,
       register_no, loaded_at, coalesce(sales = 0 AND ms IS NOT NULL, false) AS imputed
FROM daily_sales d LEFT JOIN m ON d.store_id = m.store_id
"""

# Sales rows whose key is a real date in January-May 2017.
FILTER_DATE_RANGE_SQL = "SELECT * FROM daily_sales WHERE " + _DATE.format(k="day_key") + " BETWEEN DATE '2017-01-01' AND DATE '2017-05-31'"

# Cleaned sales rows of 2016 and 2017 with the test flag.
SPLIT_BY_YEAR_SQL = "SELECT *, year = 2017 AS is_test FROM (" + DROP_ZERO_SALES_SQL + ") WHERE year IN (2016, 2017)"

# Per store and day, totals over each register's current row.
STORE_DAILY_TOTALS_SQL = """
WITH cur AS (
  SELECT store_id, register_no, day_key,
         arg_max(sales, (loaded_at, sales, year, month, week)) AS sales,
         max(loaded_at) AS loaded_at
  FROM daily_sales GROUP BY store_id, register_no, day_key
)
SELECT store_id, day_key, sum(sales) AS sales_total, count(*) AS registers,
       count(*) FILTER (WHERE sales IS NULL) AS null_sales, max(loaded_at) AS last_loaded_at
FROM cur GROUP BY store_id, day_key
"""

# Calendar parts of every distinct real trading-day key.
ADD_CALENDAR_PARTS_SQL = """
WITH k AS (SELECT DISTINCT day_key, """ + _DATE.format(k="day_key") + """ AS day_date FROM daily_sales)
SELECT day_key, day_date, CAST(year(day_date) AS INTEGER) AS year, CAST(month(day_date) AS INTEGER) AS month,
       CAST(weekofyear(day_date) AS INTEGER) AS week, CAST(day(day_date) AS INTEGER) AS day_of_month
FROM k WHERE day_date IS NOT NULL
"""

# Distinct store codes with their parsed store ids.
PARSE_STORE_ID_SQL = "SELECT DISTINCT store_code, " + _STORE.format(c="store_code") + " AS store_id FROM staffing_weeks"

# Distinct week keys with their dates and validity.
PARSE_DATE_KEY_SQL = (
    "SELECT week_key, d AS week_date, d IS NOT NULL AS valid FROM (SELECT DISTINCT week_key, "
    + _DATE.format(k="week_key") + " AS d FROM staffing_weeks WHERE week_key IS NOT NULL)"
)

# Clean weekly staffing rows.
INGEST_STAFFING_WEEKS_SQL = """
WITH p AS (SELECT *, """ + _STORE.format(c="store_code") + " AS sid, " + _DATE.format(k="week_key") + """ AS wd FROM staffing_weeks)
SELECT sid AS store_id, store_code, week_key, wd AS week_date, CAST(year(wd) AS INTEGER) AS year,
       CAST(month(wd) AS INTEGER) AS month, CAST(weekofyear(wd) AS INTEGER) AS week,
       demand_hrs, sched_hrs, sched_eff, ft_count, pt_count, fixed_hrs
FROM p WHERE sid IS NOT NULL AND wd IS NOT NULL
"""

# Clean workbook rows.
INGEST_STAFFING_EXTRACTS_SQL = """
WITH p AS (SELECT *, """ + _STORE.format(c="store_code") + " AS sid, " + _DATE.format(k="week_key") + """ AS wd FROM staffing_extracts)
SELECT source_file, sheet_row, sid AS store_id, store_code, week_key, wd AS week_date, CAST(year(wd) AS INTEGER) AS year,
       CAST(month(wd) AS INTEGER) AS month, CAST(weekofyear(wd) AS INTEGER) AS week,
       demand_hrs, sched_hrs, sched_eff, ft_count, pt_count, fixed_hrs
FROM p WHERE sid IS NOT NULL AND wd IS NOT NULL
"""

# Clean daily sales rows.
INGEST_DAILY_SALES_SQL = """
WITH p AS (SELECT *, """ + _DATE.format(k="day_key") + """ AS dd FROM daily_sales)
SELECT store_id, register_no, day_key, dd AS day_date, year, month, week, sales, loaded_at FROM p
WHERE dd IS NOT NULL AND year = year(dd) AND month = month(dd) AND week = weekofyear(dd)
"""

# Current version of each register-day with its count of distinct arrivals.
STREAM_SALES_UPSERT_SQL = """
SELECT store_id, register_no, day_key,
       arg_max(year, (loaded_at, sales, year, month, week)) AS year,
       arg_max(month, (loaded_at, sales, year, month, week)) AS month,
       arg_max(week, (loaded_at, sales, year, month, week)) AS week,
       arg_max(sales, (loaded_at, sales, year, month, week)) AS sales,
       max(loaded_at) AS loaded_at, CAST(count(DISTINCT loaded_at) AS INTEGER) AS versions
FROM daily_sales GROUP BY store_id, register_no, day_key
"""

# Each PT count of the clean weekly feed with its frequency and frequency rank.
INDEX_LABELS_SQL = """
WITH clean AS (""" + INGEST_STAFFING_WEEKS_SQL + """),
c AS (SELECT pt_count AS label, count(*) AS frequency FROM clean WHERE pt_count IS NOT NULL GROUP BY pt_count)
SELECT label, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index
FROM c
"""
