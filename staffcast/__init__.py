"""staffcast: retail sales and staffing forecasting on Spark.

The package turns raw store feeds (weekly staffing sheets, yearly staffing
workbooks and daily till takings) into clean tables, holdout splits, model
forecasts of full-time and part-time headcount and sales, error metrics and a
best-fit leaderboard.  Every step is a DataFrame-in, DataFrame-out function, so
Catalyst plans the whole chain and the work spreads across the cluster.

Sub-packages:

* ``functions``  - column expressions (store ids, date keys, calendar parts).
* ``sources``    - readers for Parquet tables, CSV feeds and spreadsheet workbooks.
* ``operators``  - table operators: cleaning, splits, features, models, metrics, reports.
* ``plans``      - end-to-end jobs that chain operators over the input tables.
* ``streaming``  - Structured Streaming jobs over the sales feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
