"""Headed CSV feeds read by column position with a declared schema.

The header line is skipped and its names are ignored; a cell that does not
parse as its type becomes null, a missing trailing cell is null and extra
cells are dropped.  Spaces inside text cells are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffcast.sources.tables import SALES_CSV_SCHEMA, STAFFING_SCHEMA


def read_csv_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV files at ``path`` taking columns by position."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_staffing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The weekly staffing sheet: store code, week key, hours and counts."""
    return read_csv_by_position(spark, path, STAFFING_SCHEMA)


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The six-column daily sales file: store, year, month, week, day key, sales."""
    return read_csv_by_position(spark, path, SALES_CSV_SCHEMA)
