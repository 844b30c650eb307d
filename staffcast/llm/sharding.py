"""Placement of documents on shards by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions.  A document draws a number for each
region, from its id and the region's name, and takes the region with the least
``-ln(draw) / weight``; so it goes on with the racks of that region and the
shards of that rack.  A child is taken in proportion to its weight.  When a
weight grows, documents only move towards that child; all others stay.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.session import Stages

REGIONS, RACKS, SHARDS = 4, 3, 2
# Bytes that a shard's index holds for each document beside its text.
ROW_BYTES = 8
# Documents numbered together when slots are given out.
SLOT_BLOCK = 100_000

# Weight of each shard by region, rack and shard.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int = REGIONS, racks: int = RACKS, shards: int = SHARDS) -> Tree:
    """A tree of equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return {
        f"region{a}": {f"rack{a}-{b}": {next(number): 1.0 for _ in range(shards)} for b in range(racks)}
        for a in range(regions)
    }


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own.

    The weights of all former regions, racks and shards stay as they are, so
    the new shard takes documents and no other one does.
    """
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region{len(tree)}": {f"rack{len(tree)}-0": {shard: weight}}}


def _pick(key: Column, weights: dict[str, float]) -> Column:
    """The child that wins the weighted draw of ``key``."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = []
    for child, weight in weights.items():
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("d"), F.lit(child).alias("child")))
    return F.least(*draws)["child"]


def place(docs: DataFrame, key: str, tree: Tree, column: str = "shard") -> DataFrame:
    """Add the shard that ``tree`` gives each row by its ``key``.

    Rows with equal keys share a shard, and so do all rows without a key.
    Shards of weight 0 or less are not allowed.
    """
    total = {r: {k: sum(s.values()) for k, s in racks.items()} for r, racks in tree.items()}
    region, rack = f"__{column}_region", f"__{column}_rack"

    def chosen(name: str, options: dict[str, Column]) -> Column:
        return reduce(lambda c, o: c.when(F.col(name) == o[0], o[1]), options.items(), F.when(F.lit(False), None))

    docs = docs.withColumn(region, _pick(F.col(key), {r: sum(w.values()) for r, w in total.items()}))
    docs = docs.withColumn(rack, chosen(region, {r: _pick(F.col(key), w) for r, w in total.items()}))
    leaves = {k: {str(s): w for s, w in shards.items()} for racks in tree.values() for k, shards in racks.items()}
    docs = docs.withColumn(column, chosen(rack, {k: _pick(F.col(key), w) for k, w in leaves.items()}).cast("int"))
    return docs.drop(region, rack)


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Place ``docs`` (``doc_id``, ``text``; other columns are ignored) on shards.

    Returns one row per row with ``doc_id``, ``size`` (bytes of the text and
    its index entry), ``text_crc32``, ``law`` (``key``: the id decides),
    ``shard``, ``slot`` (0, 1, ... within the shard) and ``grown_shard``, the
    shard in the tree ``grown``.  A null text has no bytes.
    """
    stages = Stages(docs.sparkSession, "shards")
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(data).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = place(place(rows, "doc_id", tree), "doc_id", grown, "grown_shard")
    # Row numbers are fixed by the written table, so blocks of equal ids can be split.
    placed = stages.write(rows.withColumn("row", F.monotonically_increasing_id()))
    blocks = max(1, math.ceil(placed.count() / SLOT_BLOCK))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    before = placed.groupBy("shard", "block").count().selectExpr(
        "shard", "block", "sum(count) over (partition by shard order by block) - count as before"
    )
    result = placed.join(before, ["shard", "block"]).selectExpr(
        "doc_id", "size", "text_crc32", "law", "shard",
        "before + row_number() over (partition by shard, block order by row) - 1 as slot", "grown_shard",
    )
    return result


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of all ``documents``, now and with one more shard."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return shard_documents(docs, even_tree(), with_new_region(even_tree()))
