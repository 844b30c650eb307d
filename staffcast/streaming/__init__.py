"""Structured Streaming jobs over the daily sales feed."""

from staffcast.streaming.sales_stream import (
    current_register_rows,
    current_store_totals,
    run_sales_stream,
)

__all__ = ["current_register_rows", "current_store_totals", "run_sales_stream"]
