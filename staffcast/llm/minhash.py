"""Near-duplicate documents by MinHash.

Documents are near copies when the sets of their five-word shingles overlap by
three quarters or more.  Many universal hash minima per set, cut into bands,
bring near copies into common buckets; agreement of the minima sorts out weak
pairs, full sets confirm the others, and connected components form the groups.

Buckets can be huge (a template, a page copied with small changes), so their
members are never paired with each other outright.  Each bucket first compares
its members with one pivot, and a second time with a pivot from the largest
group found so far.  Members still outside that group meet the others by their
rarest shingles: near copies always share one of the rarest quarter, while texts
that have only a template in common do not.  So no link that could join two
groups is missed.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.components import connected_components
from staffcast.llm.rows import pack, unpack
from staffcast.llm.words import NOT_SPACE, find_words, hash_words, mix, random_words, text_blocks
from staffcast.operators.joins import bounded_broadcast
from staffcast.session import Stages

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 32 bands of 4 minima: a pair of similarity 0.75 shares no band once in 190,000.
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
# Shingles are counted in this many slots, to tell rare ones from common ones.
SLOTS = 1 << 20
# Minima are kept to 4 bits, 16 to a 64-bit integer, to estimate similarity.
LANES = 16

_FACTORS = random_words(HASHES, seed=3) | np.uint64(1)
_SHIFTS = random_words(HASHES, seed=4)
_STEPS = random_words(SHINGLE_WORDS, seed=5) | np.uint64(1)
_BAND_FACTORS = random_words(ROWS, seed=6) | np.uint64(1)


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of ``column``."""
    for _, raw, offsets in text_blocks(column):
        starts, ends = find_words(raw, offsets, NOT_SPACE)
        words = hash_words(raw, starts, ends)
        first = np.searchsorted(starts, offsets)
        whole = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for i, step in enumerate(_STEPS):
            whole += words[i : len(words) - SHINGLE_WORDS + 1 + i] * step
        whole = mix(whole)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(whole[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                short = (words[a:b] * _STEPS[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short]))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        values = shingles[at : at + 1024, None] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return least


def _list_column(values: list[np.ndarray], width: int | None = None) -> pa.Array:
    flat = np.concatenate(values) if values else np.zeros(0, dtype=np.uint64)
    sizes = [len(v) for v in values] if width is None else [width] * len(values)
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(flat.view(np.int64))
    )


def _set_keys(sets: list[np.ndarray]) -> list[pa.Array]:
    """Two 64-bit sums that name a set, and its size."""
    one = [mix(s).sum(dtype=np.uint64) for s in sets]
    two = [mix(s ^ _SHIFTS[0]).sum(dtype=np.uint64) for s in sets]
    return [
        pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
        pa.array(np.array(two, dtype=np.uint64).view(np.int64)),
        pa.array([len(s) for s in sets], type=pa.int64()),
    ]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_key", "k1", "k2", "n_shingles", "signature", "bands"]
    lanes = np.uint64(4) * np.arange(LANES, dtype=np.uint64)
    of_band = random_words(BANDS, seed=7)
    for batch in batches:
        sets, signatures, bands = [], [], []
        for shingles in _shingle_sets(batch.column("text")):
            sets.append(shingles)
            least = mix(_minima(shingles))
            bits = (least & np.uint64(15)).reshape(-1, LANES) << lanes
            signatures.append(np.bitwise_or.reduce(bits, axis=1))
            keys = (least.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
            bands.append(mix(keys ^ of_band) if len(shingles) else keys[:0])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                batch.column("text_key"),
                *_set_keys(sets),
                _list_column(signatures, HASHES // LANES),
                _list_column(bands),
            ],
            names=names,
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            sets = list(_shingle_sets(batch.column("text").slice(at, 256)))
            yield pa.RecordBatch.from_arrays(
                [*_set_keys(sets), _list_column(sets)], names=["k1", "k2", "n_shingles", "shingles"]
            )


def _unlike(a: str, b: str) -> str:
    """SQL: how many of the minima of two signatures differ, by their 4 bits."""
    terms = []
    for i in range(HASHES // LANES):
        x = f"({a}[{i}] ^ {b}[{i}])"
        folded = f"({x} | shiftrightunsigned({x}, 1))"
        folded = f"({folded} | shiftrightunsigned({folded}, 2))"
        terms.append(f"bit_count({folded} & {0x1111111111111111}L)")
    return " + ".join(terms)


def _most_unlike() -> int:
    """Differing minima that a pair at the threshold exceeds once in 300,000."""
    p = (1 - SIMILARITY_PERCENT / 100) * 15 / 16
    return math.ceil(HASHES * p + 4.5 * math.sqrt(HASHES * p * (1 - p)))


class _Links:
    """Confirms candidate pairs of nodes and keeps the groups that they form."""

    def __init__(self, signatures: DataFrame, shingles: DataFrame, stages: Stages):
        self._signatures, self._shingles, self._stages = signatures, shingles, stages
        self.groups: DataFrame | None = None

    def add(self, pairs: DataFrame) -> None:
        """Confirm ``pairs`` (``a``, ``b``) on full sets and join their groups."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        for side in ("a", "b"):
            pairs = pairs.join(
                self._signatures.select(F.col("node").alias(side), F.col("signature").alias(f"s{side}")), side
            )
        likely = self._stages.write(pairs.filter(f"{_unlike('sa', 'sb')} <= {_most_unlike()}").select("a", "b"))
        full = likely
        for side in ("a", "b"):
            full = full.join(
                self._shingles.select(F.col("node").alias(side), F.col("shingles").alias(f"w{side}")), side
            )
        shared = F.size(F.array_intersect("wa", "wb"))
        union = F.size("wa") + F.size("wb") - shared
        found = self._stages.write(full.filter(shared * 100 >= union * SIMILARITY_PERCENT).select("a", "b"))
        self._stages.drop(likely)
        if self.groups is None:
            self.groups = connected_components(found, self._stages)
        elif not found.isEmpty():
            self._merge(found)

    def _merge(self, found: DataFrame) -> None:
        """Join the groups that ``found`` links; only their labels go through the components."""
        for side in ("a", "b"):
            found = self.label(found.withColumnRenamed(side, "node")).drop("node").withColumnRenamed("group", side)
        joined = connected_components(found, self._stages)
        moved = bounded_broadcast(joined.select(F.col("node").alias("component"), F.col("component").alias("least")))
        members = self.groups.join(moved, "component", "left").select(
            "node", F.coalesce("least", "component").alias("component")
        )
        self.groups = self._stages.write(members.unionByName(joined))

    def label(self, members: DataFrame) -> DataFrame:
        """``members`` with the group of each ``node``; alone, it is its own."""
        joined = members.join(self.groups, "node", "left")
        return joined.withColumn("group", F.coalesce("component", "node")).drop("component")


def text_key(text: str) -> Column:
    """Two hashes that name a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group near copies among ``docs`` (columns ``doc_id`` and ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its shingle set), ``component_id`` (the smallest ``doc_id`` of the group)
    and ``kept`` (whether ``doc_id`` is that one).  Other columns of ``docs``
    are ignored.

    Words are split at ASCII white space and A-Z count as a-z.  A text of one
    to four words is a single shingle; an empty, blank or null text has none
    and is alone in its group.  Rows with equal sets are linked, whatever
    their ids; a null id never names a group unless all its members lack one,
    and is never ``kept`` otherwise.
    """
    return _keyed_groups(docs).drop("group_key", "text_key")


def _keyed_groups(docs: DataFrame) -> DataFrame:
    """The rows of ``near_duplicate_groups`` with two more columns for repeated and null ids:
    ``group_key`` tells groups apart (null for a text without words), ``text_key`` texts."""
    stages = Stages(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    key = "k1 long, k2 long, n_shingles long"
    schema = f"doc_id long, text_key struct<a:long,b:long>, {key}, signature array<long>, bands array<long>"
    sketches = stages.write(docs.withColumn("text_key", text_key("text")).mapInArrow(_sketch, schema))
    same_set = ["k1", "k2", "n_shingles"]
    # One node for each distinct set. Its number is fixed once the table is written.
    nodes = stages.write(
        sketches.filter("n_shingles > 0")
        .groupBy(*same_set)
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stages.write(
        entries.groupBy("bucket").agg(F.count("node").alias("size"), F.min("node").alias("pivot")).filter("size > 1")
    )
    members = stages.write(entries.join(shared, "bucket"))
    stages.drop(shared)

    crowd = stages.write(members.select("node").distinct().join(nodes.select("node", "first_id", *same_set), "node"))
    wanted = bounded_broadcast(crowd.select(F.col("first_id").alias("wanted_id")).distinct())
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    shingles = stages.write(
        texts.mapInArrow(_full_sets, f"{key}, shingles array<long>")
        .join(crowd.select("node", *same_set), same_set)
        .dropDuplicates(["node"])
        .select("node", "shingles")
    )
    links = _Links(nodes.select("node", "signature"), shingles, stages)
    links.add(members.filter("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
    links.add(_second_pivots(links.label(members.filter("size > 2"))))
    links.add(_strays(links.label(members.filter("size > 2")), shingles, stages))

    grouped = links.label(nodes.select("node", "first_id", *same_set))
    least = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "group").select(*same_set, "component_id", F.col("group").alias("group_key"))
    result = sketches.select("doc_id", "text_key", *same_set).join(named, same_set, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    result = stages.write(
        result.select(
            "doc_id", "n_shingles", component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key", "text_key",
        )
    )
    stages.drop(sketches, nodes, members, crowd, shingles)
    return result


def _largest_groups(members: DataFrame) -> DataFrame:
    """For each bucket that holds several groups, the largest one and a node of it."""
    by_group = members.groupBy("bucket", "group").agg(
        F.count("node").alias("n"), F.min(F.struct(F.xxhash64("node", "bucket"), "node"))["node"].alias("pivot")
    )
    return (
        by_group.groupBy("bucket")
        .agg(F.max(F.struct("n", "group", "pivot")).alias("top"), F.count("group").alias("groups"))
        .filter("groups > 1")
        .select("bucket", F.col("top.group").alias("main"), F.col("top.pivot").alias("new_pivot"))
    )


def _second_pivots(members: DataFrame) -> DataFrame:
    """Pair what is outside a bucket's largest group with a random node of it."""
    outside = members.join(_largest_groups(members), "bucket").filter("group <> main")
    return outside.select(F.col("node").alias("a"), F.col("new_pivot").alias("b"))


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's sets fall into each slot."""
    counts = np.zeros(SLOTS, dtype=np.int64)
    for batch in batches:
        slots = batch.column("shingles").flatten().to_numpy() & (SLOTS - 1)
        counts += np.bincount(slots, minlength=SLOTS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of ``sets`` fall into each slot.

    There may be a million slots, so they reach the driver as Arrow columns: as rows,
    they would take hundreds of megabytes there.
    """
    found = sets.select("shingles").mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rarest(counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingles of each set that a near copy must share one of, rarest first.

    Two sets above the threshold differ in less than a quarter of either, so whatever
    the order of shingles, they share one of the first quarter.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                keys = []
                for row in part.column("shingles"):
                    shingles = row.values.to_numpy()
                    order = np.lexsort((shingles, counts[shingles & (SLOTS - 1)]))
                    keys.append(shingles[order[: len(order) - -(-len(order) * SIMILARITY_PERCENT // 100) + 1]])
                sizes = [len(k) for k in keys]
                rows = pa.array(np.repeat(np.arange(len(keys)), sizes))
                place = np.concatenate([np.arange(n) for n in sizes])
                yield pa.RecordBatch.from_arrays(
                    [*part.drop_columns("shingles").take(rows).columns, pa.array(np.concatenate(keys)), pa.array(place)],
                    names=["node", "group", "stray", "size", "shingle", "place"],
                )

    return pick


def _strays(members: DataFrame, shingles: DataFrame, stages: Stages) -> DataFrame:
    """Pair what is outside a bucket's largest group with all likely members of other groups.

    Sets that first meet late in the order of shingles have too few left to be near copies.
    """
    stray = F.max(F.col("group") != F.col("main")).alias("stray")
    mixed = members.join(_largest_groups(members), "bucket").groupBy("node", "group").agg(stray)
    sets = stages.write(mixed.join(shingles, "node").select("node", "group", "stray", F.size("shingles").alias("size"), "shingles"))
    counts = _slot_counts(sets)
    keys = stages.write(sets.mapInArrow(_rarest(counts), "node long, group long, stray boolean, size int, shingle long, place long"))
    one = keys.filter("stray").select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("node", "group", "size", "place")))
    other = keys.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("node", "group", "size", "place", "stray")))
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    enough = left * (100 + SIMILARITY_PERCENT) >= (F.col("size_a") + F.col("size_b")) * SIMILARITY_PERCENT
    once = ~F.col("stray_b") | (F.col("node_a") < F.col("node_b"))
    pairs = one.join(other, "shingle").filter(enough & once & (F.col("group_a") != F.col("group_b")))
    pairs = stages.write(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    stages.drop(sets, keys)
    return pairs


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns unchanged.

    That with the smallest ``doc_id`` stays; of equal ids any one text, of equal texts
    with equal ids any one row.  Rows without an id stay only if no other can.
    """
    identity = ["doc_id", "text_key"]
    rows = _keyed_groups(docs).groupBy("group_key", *identity).agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), *identity, "copies")).alias("first")
    grouped = rows.filter("group_key is not null").groupBy("group_key").agg(first).select("first.*").drop("no_id")
    kept = grouped.unionByName(rows.filter("group_key is null").select(*identity, "copies"))
    kept = bounded_broadcast(kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text"), "copies"))
    keyed = pack(docs).withColumns({"doc_id": F.col("document.doc_id").cast("long"), "text_key": text_key("text")})
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_text"))
    found = keyed.join(kept, same)
    once = found.filter("copies = 1").unionByName(found.filter("copies > 1").dropDuplicates(identity))
    return unpack(once, docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
