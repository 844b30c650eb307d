"""Repeatable training/test splits and store sampling.

Randomness comes from hashing the seed with row content, never from
``rand()`` or ``randomSplit``, so an assignment does not change when the data
is repartitioned, reordered or re-read after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**63, to map a signed 64-bit hash onto [0, 1).
_TWO_63 = float(2**63)


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A pseudo-random number in [0, 1) determined by ``seed`` and the columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.cast("double") + F.lit(_TWO_63)) / F.lit(2 * _TWO_63)


def split_random(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: each row is a test row with probability ``test_fraction``.

    Identical rows are split independently: rows are counted per distinct
    content (a partial aggregate, so heavy repeats never gather in one task)
    and each copy is hashed with its occurrence number.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    u = unit_hash(seed, F.struct(*[F.col(c) for c in cols]), F.col("_copy"))
    return copies.select(*cols, (u < F.lit(test_fraction)).alias("is_test"))


def split_by_year(df: DataFrame, train_years=(2016,), test_years=(2017,)) -> DataFrame:
    """Keep rows of the training and test years and flag the test ones."""
    return df.where(F.col("year").isin(*train_years, *test_years)).withColumn(
        "is_test", F.col("year").isin(*test_years)
    )


def sample_stores(df: DataFrame, n: int = 5, seed: int = 42, key: str = "store_id") -> DataFrame:
    """Exactly ``n`` distinct stores (all when fewer), chosen by seeded hash.

    A per-partition top-n followed by a merge of n rows per partition; no
    store list ever reaches the driver.
    """
    stores = df.where(F.col(key).isNotNull()).select(key).distinct()
    return stores.orderBy(unit_hash(seed, F.col(key)), F.col(key)).limit(n)


def season_flag(year: int = 2016, from_month: int = 9) -> Column:
    """True for rows in the holdout season: ``year``, month ``from_month`` on."""
    return F.coalesce((F.col("year") == year) & (F.col("month") >= from_month), F.lit(False))


def holdout_test_rows(df: DataFrame, year: int = 2016, from_month: int = 9) -> DataFrame:
    """Rows in the holdout season."""
    return df.where(season_flag(year, from_month))


def holdout_train_rows(df: DataFrame, year: int = 2016, from_month: int = 9, past_only: bool = False) -> DataFrame:
    """Rows outside the holdout season; with ``past_only`` only rows whose week
    starts before the season begins."""
    if past_only:
        start = F.make_date(F.lit(year), F.lit(from_month), F.lit(1))
        return df.where(F.col("week_date") < start)
    return df.where(~season_flag(year, from_month))
