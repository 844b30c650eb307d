"""Reference SQL (DuckDB dialect) stating what the staffing jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare with the Spark jobs.  k-NN is written as brute force
here on purpose: it is the definition the grid search must equal.
"""

# Validated workbook rows: parsed store id, week date and calendar parts.
CLEAN_EXTRACTS_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(substr(store_code, 2), '^\s+|\s+$', '', 'g'), '[0-9]+')
         THEN TRY_CAST(regexp_replace(substr(store_code, 2), '^\s+|\s+$', '', 'g') AS INTEGER) END AS store_id_p,
    CASE WHEN week_key BETWEEN 10000000 AND 99999999
         THEN CAST(try_strptime(CAST(week_key AS VARCHAR), '%Y%m%d') AS DATE) END AS week_date
  FROM staffing_extracts
),
clean AS (
  SELECT source_file, sheet_row, store_id_p AS store_id, store_code, week_key, week_date,
         CAST(year(week_date) AS INTEGER) AS year, CAST(month(week_date) AS INTEGER) AS month,
         CAST(weekofyear(week_date) AS INTEGER) AS week,
         demand_hrs, sched_hrs, sched_eff, ft_count, pt_count, fixed_hrs
  FROM parsed WHERE store_id_p IS NOT NULL AND week_date IS NOT NULL
),
kept AS (
  SELECT * FROM clean WHERE store_id IN (
    SELECT store_id FROM clean GROUP BY store_id HAVING count(*) >= 22)
),
model_rows AS (
  SELECT *, (year = 2016 AND month >= 9) AS is_test FROM kept
  WHERE store_id IS NOT NULL AND demand_hrs IS NOT NULL AND sched_hrs IS NOT NULL
    AND fixed_hrs IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND week IS NOT NULL
    AND ft_count IS NOT NULL AND pt_count IS NOT NULL
)
"""


def _knn_sql(train_filter: str) -> str:
    return "WITH " + CLEAN_EXTRACTS_CTE + f""",
pairs AS (
  SELECT q.source_file, q.sheet_row, q.store_id, q.week_date, q.ft_count AS q_ft, q.pt_count AS q_pt,
         t.ft_count, t.pt_count,
         row_number() OVER (PARTITION BY q.source_file, q.sheet_row ORDER BY
           (CAST(t.store_id AS DOUBLE) - q.store_id) * (CAST(t.store_id AS DOUBLE) - q.store_id)
           + (t.demand_hrs - q.demand_hrs) * (t.demand_hrs - q.demand_hrs)
           + (t.sched_hrs - q.sched_hrs) * (t.sched_hrs - q.sched_hrs)
           + (t.fixed_hrs - q.fixed_hrs) * (t.fixed_hrs - q.fixed_hrs)
           + (CAST(t.year AS DOUBLE) - q.year) * (CAST(t.year AS DOUBLE) - q.year)
           + (CAST(t.month AS DOUBLE) - q.month) * (CAST(t.month AS DOUBLE) - q.month)
           + (CAST(t.week AS DOUBLE) - q.week) * (CAST(t.week AS DOUBLE) - q.week),
           t.store_id, t.week_key, t.ft_count, t.pt_count) AS rk
  FROM model_rows q JOIN model_rows t ON q.is_test AND NOT t.is_test {train_filter}
),
pred AS (
  SELECT source_file, sheet_row, any_value(store_id) AS store_id, any_value(week_date) AS week_date,
         any_value(q_ft) AS q_ft, any_value(q_pt) AS q_pt,
         avg(ft_count) AS p_ft, avg(pt_count) AS p_pt
  FROM pairs WHERE rk <= 7 GROUP BY source_file, sheet_row
)
SELECT source_file, sheet_row, store_id, week_date, 'knn' AS model, 'ft' AS target,
       q_ft AS actual, p_ft AS prediction, CAST(trunc(p_ft) AS INTEGER) AS prediction_trunc FROM pred
UNION ALL
SELECT source_file, sheet_row, store_id, week_date, 'knn', 'pt', q_pt, p_pt, CAST(trunc(p_pt) AS INTEGER) FROM pred
"""


# k-NN season forecast, training on every row outside the season.
SEASONAL_KNN_FORECAST_SQL = _knn_sql("")

# k-NN season forecast, training only on weeks starting before the season.
KNN_PAST_ONLY_FORECAST_SQL = _knn_sql("AND t.week_date < DATE '2016-09-01'")

# Validated workbook rows.
CLEAN_EXTRACTS_SQL = "WITH " + CLEAN_EXTRACTS_CTE + " SELECT * EXCLUDE (is_test) FROM model_rows"

# Rows per store with the 22-row history flag.
STORE_ROW_COUNTS_SQL = "WITH " + CLEAN_EXTRACTS_CTE + """
SELECT store_id, count(*) AS n_rows, count(*) >= 22 AS kept FROM clean GROUP BY store_id
"""

# Every row of stores with at least 22 rows.
FILTER_MIN_HISTORY_SQL = "WITH " + CLEAN_EXTRACTS_CTE + " SELECT * FROM kept"

# Season rows of kept stores.
HOLDOUT_TEST_ROWS_SQL = "WITH " + CLEAN_EXTRACTS_CTE + " SELECT * FROM kept WHERE year = 2016 AND month >= 9"

# Rows of kept stores outside the season.
HOLDOUT_TRAIN_ROWS_SQL = "WITH " + CLEAN_EXTRACTS_CTE + " SELECT * FROM kept WHERE NOT (year = 2016 AND month >= 9)"

# Rows of kept stores whose week starts before the season.
HOLDOUT_TRAIN_ROWS_PAST_ONLY_SQL = "WITH " + CLEAN_EXTRACTS_CTE + " SELECT * FROM kept WHERE week_date < DATE '2016-09-01'"

# Stores with season presence and first and last week.
DISTINCT_STORES_SQL = "WITH " + CLEAN_EXTRACTS_CTE + """
SELECT store_id, bool_or(year = 2016 AND month >= 9) AS in_season,
       min(week_date) AS first_week, max(week_date) AS last_week
FROM clean GROUP BY store_id
"""

# Exact first quartile of rows per store.
HISTORY_QUANTILE_THRESHOLD_SQL = "WITH " + CLEAN_EXTRACTS_CTE + """,
counts AS (SELECT store_id, count(*) AS n FROM clean GROUP BY store_id)
SELECT count(*) AS stores, quantile_cont(n, 0.25) AS q1, min(n) AS min_rows, max(n) AS max_rows FROM counts
"""

# Keys, features and targets of validated workbook rows.
SELECT_MODEL_COLUMNS_SQL = "WITH " + CLEAN_EXTRACTS_CTE + """
SELECT source_file, sheet_row, store_id, demand_hrs, sched_hrs, fixed_hrs, year, month, week, ft_count, pt_count
FROM clean
"""

# Training mean of each target for every season row.
MEAN_BASELINE_FORECAST_SQL = "WITH " + CLEAN_EXTRACTS_CTE + """,
m AS (SELECT avg(ft_count) AS p_ft, avg(pt_count) AS p_pt FROM model_rows WHERE NOT is_test)
SELECT source_file, sheet_row, store_id, week_date, 'mean' AS model, 'ft' AS target, ft_count AS actual,
       p_ft AS prediction, CAST(trunc(p_ft) AS INTEGER) AS prediction_trunc FROM model_rows, m WHERE is_test
UNION ALL
SELECT source_file, sheet_row, store_id, week_date, 'mean', 'pt', pt_count, p_pt, CAST(trunc(p_pt) AS INTEGER)
FROM model_rows, m WHERE is_test
"""

# Error measures of the k-NN season forecast.
REGRESSION_METRICS_SQL = "WITH knn AS (" + SEASONAL_KNN_FORECAST_SQL + """)
SELECT model, target, count(*) AS n, avg((prediction - actual) * (prediction - actual)) AS mse,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse, avg(abs(prediction - actual)) AS mae
FROM knn GROUP BY model, target
"""

# Per-store error measures of the k-NN season forecast.
METRICS_BY_STORE_SQL = "WITH knn AS (" + SEASONAL_KNN_FORECAST_SQL + """)
SELECT store_id, model, target, count(*) AS n, avg((prediction - actual) * (prediction - actual)) AS mse,
       sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse, avg(abs(prediction - actual)) AS mae
FROM knn GROUP BY store_id, model, target
"""

# Actual and predicted FT-to-PT ratios per store.
STAFFING_MIX_SQL = "WITH knn AS (" + SEASONAL_KNN_FORECAST_SQL + """),
s AS (
  SELECT model, store_id,
         CAST(sum(CASE WHEN target = 'ft' THEN actual END) AS BIGINT) AS ft_actual,
         CAST(sum(CASE WHEN target = 'pt' THEN actual END) AS BIGINT) AS pt_actual,
         sum(CASE WHEN target = 'ft' THEN prediction END) AS ft_pred,
         sum(CASE WHEN target = 'pt' THEN prediction END) AS pt_pred
  FROM knn GROUP BY model, store_id)
SELECT *, CASE WHEN pt_actual <> 0 THEN ft_actual / pt_actual END AS actual_ratio,
          CASE WHEN pt_pred <> 0 THEN ft_pred / pt_pred END AS predicted_ratio FROM s
"""

# Truncated display values of the k-NN season forecast.
TRUNCATE_PREDICTION_SQL = "WITH knn AS (" + SEASONAL_KNN_FORECAST_SQL + """)
SELECT source_file, sheet_row, target, prediction, prediction_trunc FROM knn
"""

# k-NN predictions lined up with their test rows.
ATTACH_ACTUALS_SQL = "WITH knn AS (" + SEASONAL_KNN_FORECAST_SQL + """)
SELECT source_file, sheet_row, target, store_id, week_date, actual, prediction FROM knn
"""

# Date-ordered PT series of the k-NN forecast.
PREDICTION_SERIES_SQL = "WITH knn AS (" + SEASONAL_KNN_FORECAST_SQL + """)
SELECT row_number() OVER (ORDER BY week_date, store_id, source_file, sheet_row) AS seq,
       source_file, sheet_row, week_date, store_id, actual, prediction_trunc
FROM knn WHERE target = 'pt'
"""

# Truncated k-NN forecasts scored as class labels.
CLASSIFICATION_METRICS_SQL = "WITH knn AS (" + SEASONAL_KNN_FORECAST_SQL + """),
p AS (SELECT model, target, actual AS a, prediction_trunc AS p FROM knn),
t AS (SELECT model, target, a AS c, count(*) AS support, count(*) FILTER (WHERE a = p) AS hits FROM p GROUP BY model, target, a),
q AS (SELECT model, target, p AS c, count(*) AS npred FROM p GROUP BY model, target, p),
l AS (
  SELECT t.model, t.target, support, hits,
         CASE WHEN coalesce(npred, 0) > 0 THEN hits / npred ELSE 0 END AS prec, hits / support AS rec
  FROM t LEFT JOIN q ON t.model = q.model AND t.target = q.target AND t.c = q.c)
SELECT model, target, sum(support) AS n, sum(hits) / sum(support) AS accuracy,
       sum(prec * support) / sum(support) AS weighted_precision,
       sum(rec * support) / sum(support) AS weighted_recall,
       sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * support) / sum(support) AS weighted_f1
FROM l GROUP BY model, target
"""
