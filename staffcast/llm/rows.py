"""Rows of any columns, carried through an operator without clashes of names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns of ``docs`` as one column ``document``."""
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select(F.struct(F.lit(0).alias(""), *rest).alias("document"), "text")


def unpack(packed: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names`` of the rows that were packed, ``text`` as it is now."""
    return packed.select(*[F.col("text") if n == "text" else F.col("document").getField(n).alias(n) for n in names])
