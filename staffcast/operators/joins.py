"""Joins of rows to small per-key tables (per store, per group).

A table with one row per store or per model group is usually tiny, but
nothing about the feeds promises how many stores there are.  Such a table is
written once, counted, and broadcast only when the count proves it small;
beyond that it is shuffle-joined, and adaptive execution splits the
partitions of a dominant key.  Broadcasting spares the shuffle of the large
side, which at scale costs far more than the extra scan of the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.session import cut_lineage

# One row per store: a key and a few numbers, a few dozen bytes a row.
PER_STORE_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = PER_STORE_BROADCAST_ROWS) -> DataFrame:
    """``small`` materialized, marked for broadcast when it has at most
    ``max_rows`` rows; otherwise returned for a shuffle join."""
    written = cut_lineage(small)
    return F.broadcast(written) if written.count() <= max_rows else written
