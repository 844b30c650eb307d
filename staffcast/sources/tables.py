"""Declared schemas of the three feeds and a Parquet table reader."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Weekly staffing sheet (CSV feed): store code, week start key, hours, counts.
STAFFING_SCHEMA = _schema(
    ("store_code", StringType()),
    ("week_key", IntegerType()),
    ("demand_hrs", DoubleType()),
    ("sched_hrs", DoubleType()),
    ("sched_eff", DoubleType()),
    ("ft_count", IntegerType()),
    ("pt_count", IntegerType()),
    ("fixed_hrs", DoubleType()),
)

# Daily sales as the original sales CSV lays it out (six columns).
SALES_CSV_SCHEMA = _schema(
    ("store_id", IntegerType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("week", IntegerType()),
    ("day_key", IntegerType()),
    ("sales", DoubleType()),
)

# Daily till takings feed: one row per store, register and day, with arrival time.
DAILY_SALES_SCHEMA = _schema(
    *[(f.name, f.dataType) for f in SALES_CSV_SCHEMA.fields],
    ("register_no", IntegerType()),
    ("loaded_at", TimestampType()),
)

# Yearly staffing workbooks, stacked; one row per worksheet row.
EXTRACTS_SCHEMA = _schema(
    ("source_file", StringType()),
    ("sheet_row", IntegerType()),
    ("store_code", StringType()),
    ("week_key", IntegerType()),
    ("ft_count", IntegerType()),
    ("pt_count", IntegerType()),
    ("sched_eff", DoubleType()),
    ("demand_hrs", DoubleType()),
    ("sched_hrs", DoubleType()),
    ("fixed_hrs", DoubleType()),
)

SCHEMAS = {
    "staffing_weeks": STAFFING_SCHEMA,
    "staffing_extracts": EXTRACTS_SCHEMA,
    "daily_sales": DAILY_SALES_SCHEMA,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name, casting each column and
    filling a missing one with nulls."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<data_dir>/<name>.parquet``) with its declared schema."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
