"""Exact k-nearest-neighbour regression without a cross join.

Brute force pairs every test row with every training row.  Here the training
rows are dealt into boxes of about the same number of rows, halved again and
again across their widest feature (a k-d tree).  Each test row first meets the
training rows of its own box.  The distance D to the k-th nearest of them
bounds the true one, so a second pass over exactly the other boxes that come
within D settles every row.  The answer is exactly the brute-force one, ties
included; the pairs built grow with the rows, not with their product.

The borders of the boxes come from a bounded sample of the training rows and
only decide how fast the search is: every training row is in a box, and the
extent of a box is that of all its rows.

Training rows whose feature vectors are identical can contribute at most
their first k rows in tie order, so each such group is cut to k rows first; a
``row_number() <= k`` filter is trimmed on the map side before the shuffle, so
even a very frequent vector never gathers whole in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.session import cut_lineage

# Training rows that the borders of the boxes are learned from, at most about so many.
SAMPLE_ROWS = 200_000
# A box of fewer sampled rows is not halved, so that it holds k rows in all likelihood.
LEAST_SAMPLE = 32
# Test rows that meet a box in one task, and at once.
TEST_ROWS_IN_TASK, TEST_ROWS_AT_ONCE = 20_000, 256


def _halve(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature and border at which each box is halved; box ``i`` becomes ``2 i`` and ``2 i + 1``."""
    axes, borders = np.zeros(1 << levels, dtype=np.int64), np.full(1 << levels, np.inf)
    parts = {1: sample}
    for box in range(1, 1 << levels):
        rows = parts.pop(box, sample[:0])
        if len(rows) < 2 * LEAST_SAMPLE:
            continue
        axis = int(np.argmax(rows.std(axis=0)))
        values = rows[:, axis]
        border = np.median(values)
        if border == values.max():
            below = values[values < border]
            if not len(below):
                continue
            border = below.max()
        axes[box], borders[box] = axis, border
        parts[2 * box], parts[2 * box + 1] = rows[values <= border], rows[values > border]
    return axes, borders


def _box_of(axes: np.ndarray, borders: np.ndarray, levels: int, features: list[str]) -> Column:
    """The box that holds each row."""

    @F.pandas_udf("long")
    def box(x: pd.DataFrame) -> pd.Series:
        values, found = x.to_numpy(dtype=float), np.ones(len(x), dtype=np.int64)
        for _ in range(levels):
            found = 2 * found + (values[np.arange(len(values)), axes[found]] > borders[found])
        return pd.Series(found)

    return box(F.struct(*features))


def _squares(parts: list[np.ndarray]) -> np.ndarray:
    total = parts[0] * parts[0]
    for part in parts[1:]:
        total = total + part * part
    return total


def _boxes_within(low: np.ndarray, high: np.ndarray, boxes: np.ndarray, features: list[str]) -> Column:
    """The boxes other than its own that come as near to a row as its k-th candidate."""

    @F.pandas_udf("array<long>")
    def near(x: pd.DataFrame, own: pd.Series, limit: pd.Series) -> pd.Series:
        values, own, limit = x.to_numpy(dtype=float), own.to_numpy(), limit.to_numpy()
        found = []
        for at in range(0, len(values), TEST_ROWS_AT_ONCE):
            part = slice(at, at + TEST_ROWS_AT_ONCE)
            gaps = [np.maximum(np.maximum(low[:, i] - v, v - high[:, i]), 0.0) for i, v in enumerate(values[part].T[:, :, None])]
            within = (_squares(gaps) <= limit[part, None]) & (boxes != own[part, None])
            found.extend(boxes[row] for row in within)
        return pd.Series(found, dtype=object)

    return near(F.struct(*features), "_box", "_limit")


def _nearest(known: DataFrame, wanted: DataFrame, key: list[str], features: list[str], carry: list[str],
             tie_order: list[str], k: int) -> DataFrame:
    """The ``k`` nearest training rows of each test row in its ``_box``, none farther than its ``_limit``.

    Test rows that meet the same box are spread over tasks, so a crowded box is no bottleneck.
    """
    tasks = wanted.groupBy("_box").agg(F.ceil(F.count(F.lit(1)) / TEST_ROWS_IN_TASK).cast("long").alias("_tasks"))
    tasks = F.broadcast(cut_lineage(tasks))  # one row per box
    known = known.join(tasks, "_box").withColumn("_task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_tasks") - 1)))
    wanted = wanted.join(tasks, "_box").withColumn("_task", F.pmod(F.xxhash64(*key), F.col("_tasks")))
    wanted = wanted.select("_box", "_task", "_limit", *key, *[f"q_{f}" for f in features])
    out = wanted.select(*key).schema
    for c in carry:
        out = out.add(f"t_{c}", known.schema[f"t_{c}"].dataType)
    out = out.add("_d2", "double")

    def search(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
        train = train.sort_values([f"t_{c}" for c in tie_order], na_position="first", kind="stable")
        x, limit = train[[f"x_{f}" for f in features]].to_numpy(), test["_limit"].to_numpy()
        q = test[[f"q_{f}" for f in features]].to_numpy()
        tests, trains, distances = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        for at in range(0, len(q) if len(x) else 0, TEST_ROWS_AT_ONCE):
            part = q[at : at + TEST_ROWS_AT_ONCE]
            d2 = _squares([x[:, i] - part[:, i, None] for i in range(x.shape[1])])
            most = limit[at : at + TEST_ROWS_AT_ONCE]
            if d2.shape[1] > k:
                most = np.minimum(most, np.partition(d2, k - 1, axis=1)[:, k - 1])
            row, col = np.nonzero(d2 <= most[:, None])
            d = d2[row, col]
            order = np.lexsort((col, d, row))
            row, col, d = row[order], col[order], d[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            tests.append(at + row[first])
            trains.append(col[first])
            distances.append(d[first])
        found = [test[key].iloc[np.concatenate(tests)], train[[f"t_{c}" for c in carry]].iloc[np.concatenate(trains)]]
        return pd.concat([f.reset_index(drop=True) for f in found], axis=1).assign(_d2=np.concatenate(distances))

    return known.groupBy("_box", "_task").cogroup(wanted.groupBy("_box", "_task")).applyInPandas(search, out)


def knn_regression(
    train: DataFrame,
    test: DataFrame,
    features: list[str],
    targets: list[str],
    key: list[str],
    tie_order: list[str],
    k: int = 7,
    rows_per_cell: int = 4096,
) -> DataFrame:
    """Mean target of the ``k`` training rows nearest to each test row.

    Distance is Euclidean over ``features`` as given (scale them first if
    wanted).  At equal distance the training row first in ``tie_order`` wins;
    identical training rows count separately.  ``rows_per_cell`` is about how
    many training rows share a box.  Returns ``key`` columns plus
    ``prediction_<target>`` per target.  Raises when there are fewer than
    ``k`` training rows.
    """
    carry = list(dict.fromkeys([*tie_order, *targets]))
    xs, qs = [f"x_{f}" for f in features], [f"q_{f}" for f in features]
    known = train.select(*[F.col(f).cast("double").alias(x) for f, x in zip(features, xs, strict=True)],
                         *[F.col(c).alias(f"t_{c}") for c in carry])
    order = [F.col(f"t_{c}").asc_nulls_first() for c in tie_order]
    same = Window.partitionBy(*xs).orderBy(*order)
    known = cut_lineage(known.withColumn("_dup", F.row_number().over(same)).where(F.col("_dup") <= k).drop("_dup"))
    wanted = test.select(*key, *[F.col(f).cast("double").alias(q) for f, q in zip(features, qs, strict=True)])

    n = known.count()
    if n < k and not wanted.isEmpty():
        raise ValueError(f"k-nearest neighbours needs at least k={k} training rows")
    levels = max(0, math.ceil(math.log2(max(1, n) / rows_per_cell)))
    share = F.pmod(F.xxhash64(*xs, *[f"t_{c}" for c in carry]), F.lit(1_000_000)) < F.lit(math.ceil(1_000_000 * SAMPLE_ROWS / max(1, n)))
    sample = known.where(share).select(*xs).toArrow() if levels else None
    sample = np.column_stack([c.to_numpy() for c in sample.columns]) if levels else np.zeros((0, len(xs)))
    axes, borders = _halve(sample, levels)
    known = cut_lineage(known.withColumn("_box", _box_of(axes, borders, levels, xs)))
    wanted = cut_lineage(wanted.withColumn("_box", _box_of(axes, borders, levels, qs)))

    first = cut_lineage(_nearest(known, wanted.withColumn("_limit", F.lit(math.inf)), key, features, carry, tie_order, k))
    # One row per box: its extent.
    extent = known.groupBy("_box").agg(*[F.min(x) for x in xs], *[F.max(x) for x in xs]).toArrow()
    extent = [c.to_numpy() for c in extent.columns]
    low, high = (np.column_stack(part) for part in (extent[1 : 1 + len(xs)], extent[1 + len(xs) :]))
    reach = first.groupBy(*key).agg(F.when(F.count(F.lit(1)) >= k, F.max("_d2")).alias("_limit"))
    wide = wanted.join(reach.hint("merge"), key, "left").withColumn("_limit", F.coalesce("_limit", F.lit(math.inf)))
    others = wide.withColumn("_box", F.explode(_boxes_within(low, high, extent[0], qs)))
    second = cut_lineage(_nearest(known, cut_lineage(others), key, features, carry, tie_order, k))

    nearest = Window.partitionBy(*key).orderBy(F.col("_d2").asc(), *order)
    neighbours = first.unionByName(second).withColumn("_rk", F.row_number().over(nearest)).where(F.col("_rk") <= k)
    return neighbours.groupBy(*key).agg(
        *[F.avg(F.col(f"t_{t}").cast("double")).alias(f"prediction_{t}") for t in targets]
    )
