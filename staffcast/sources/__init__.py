"""Readers for the store feeds: Parquet tables, CSV files and workbooks."""

from staffcast.sources.csv import read_sales_csv, read_staffing_csv
from staffcast.sources.tables import read_table
from staffcast.sources.workbooks import read_workbooks

__all__ = ["read_sales_csv", "read_staffing_csv", "read_table", "read_workbooks"]
