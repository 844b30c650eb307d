"""Near-duplicate embeddings by lattice hashing.

Each table projects unit vectors at random onto a few blocks of eight numbers
and decodes every block to the nearest point of the E8 lattice, the densest
arrangement in eight dimensions.  Vectors with a small angle mostly share all
their lattice points.  For the others a vector also probes the neighbouring cell
of each block.  The more vectors there are, the more blocks make up a cell, and the
more tables keep up the recall, so a vector has few chance companions at any size.
Candidates are sifted by short codes and confirmed by their exact cosine.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.components import connected_components
from staffcast.llm.words import mix, random_words
from staffcast.session import Stages

COSINE = 0.95
# Width of the projections: a pair at the threshold differs by 0.4 cell widths in a block.
SCALE = 0.45
# How often two vectors share their point in a block, and their point or a neighbour:
# measured for pairs at the threshold, and for unrelated ones.
SHARED, SHARED_OR_NEAR = 0.48, 0.678
CHANCE, CHANCE_OR_NEAR = 0.013, 0.027
# The share of pairs at the threshold to be found, and chance companions of a vector at most.
RECALL, COMPANIONS = 0.9995, 16
# Signs of random projections, of which a pair at the threshold exceeds the limit once in a million.
CODE_BITS, MOST_UNLIKE = 128, 30


def _meeting(point: float, near: float, blocks: int) -> float:
    """How often two vectors meet in a table: in all blocks, or all but one, where they are near."""
    return point**blocks + blocks * point ** (blocks - 1) * (near - point)


def table_layout(n_vectors: int) -> tuple[int, int]:
    """Tables, and blocks of eight numbers in each, for so many vectors."""
    blocks = 1
    while True:
        blocks += 1
        tables = math.ceil(math.log(1 - RECALL) / math.log(1 - _meeting(SHARED, SHARED_OR_NEAR, blocks)))
        if n_vectors * tables * _meeting(CHANCE, CHANCE_OR_NEAR, blocks) <= COMPANIONS:
            return tables, blocks


@lru_cache(maxsize=4)
def _projections(size: int, columns: int) -> np.ndarray:
    return np.random.default_rng([size, columns]).normal(scale=SCALE, size=(size, columns))


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(off, worst, -1) < 0, -1.0, 1.0)
    odd = near.sum(axis=-1, keepdims=True) % 2 != 0
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + np.where(odd, step, 0.0), -1)
    return near


def nearest_lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point to each row of eight numbers, doubled, and a neighbour.

    E8 consists of the whole points of even sum and the same points moved by one
    half.  The nearest of either kind are neighbours: one is the answer and the
    other the cell to probe.
    """
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(-1, keepdims=True) <= ((x - half) ** 2).sum(-1, keepdims=True)
    return np.where(closer, whole, half) * 2, np.where(closer, half, whole) * 2


def _cells(vectors: np.ndarray, tables: int, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home cell of each vector in each table, the neighbouring cells to probe, and its code."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points = (unit @ _projections(vectors.shape[1], tables * blocks * 8)).reshape(len(vectors), tables, blocks, 8)
    factors = random_words(8 * blocks, seed=21).reshape(blocks, 8) | np.uint64(1)
    near, other = (
        (p.astype(np.int64).view(np.uint64) * factors).sum(axis=-1, dtype=np.uint64)
        for p in nearest_lattice_points(points)
    )
    home = near.sum(axis=-1, dtype=np.uint64) + random_words(tables, seed=22)
    probes = home[..., None] - near + other
    code = np.packbits(unit @ _projections(vectors.shape[1], CODE_BITS) > 0, axis=1).view(np.int64)
    return mix(home).view(np.int64), mix(probes).view(np.int64).reshape(len(vectors), -1), code


def _hash(tables: int, blocks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                vectors = [np.array(v, dtype=np.float64) for v in part.column("vector").to_pylist()]
                found: list = [None] * len(vectors)
                for size in {len(v) for v in vectors}:
                    rows = [i for i, v in enumerate(vectors) if len(v) == size]
                    for i, *row in zip(rows, *_cells(np.array([vectors[i] for i in rows]), tables, blocks), strict=True):
                        found[i] = row
                columns = (pa.array(column, pa.list_(pa.int64())) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([part.column("node"), *columns], names=["node", "home", "probes", "code"])

    return hash_vectors


def near_duplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Link all rows of ``embeddings`` whose cosine is ``COSINE`` or more.

    Reads ``vec_id`` and ``embedding`` only.  Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest ``vec_id`` reachable by links) and ``kept`` (whether that is
    its own).  Vectors that are null, empty, all zero, or hold a null or
    non-finite number link with nothing, and vectors of different length never
    link.  Equal vectors are searched for once, with their number as weight.
    """
    stages = Stages(embeddings.sparkSession, "near-vectors")
    vector = F.col("embedding").cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(usable, vector).alias("vector"),
        F.xxhash64("embedding").alias("k1"),
        F.xxhash64(F.lit(1), "embedding").alias("k2"),
    )
    nodes = stages.write(
        rows.filter("vector is not null")
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    hash_vectors = _hash(*table_layout(nodes.count()))
    schema = "node long, home array<long>, probes array<long>, code array<long>"
    cells = stages.write(nodes.select("node", "vector").mapInArrow(hash_vectors, schema))
    home = cells.select(F.col("node").alias("a"), F.explode("home").alias("cell"))
    probing = cells.select(F.col("node").alias("b"), F.explode(F.concat("home", "probes")).alias("cell"))
    pairs = home.join(probing, "cell").filter("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(cells.select(F.col("node").alias(side), F.col("code").alias(f"c{side}")), side)
    unlike = " + ".join(f"bit_count(ca[{i}] ^ cb[{i}])" for i in range(CODE_BITS // 64))
    likely = pairs = stages.write(pairs.filter(f"{unlike} <= {MOST_UNLIKE}").select("a", "b"))
    for side in ("a", "b"):
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        unit = nodes.select(
            F.col("node").alias(side), F.col("copies").alias(f"n{side}"),
            F.col("vector").alias(f"v{side}"), length.alias(f"l{side}"),
        )
        pairs = pairs.join(unit, side)
    product = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    near = (F.size("va") == F.size("vb")) & (product / (F.col("la") * F.col("lb")) >= COSINE)
    links = stages.write(pairs.filter(near).select("a", "b", "na", "nb"))
    counts = (
        links.select(F.col("a").alias("node"), F.col("nb").alias("n"))
        .unionByName(links.select(F.col("b").alias("node"), F.col("na").alias("n")))
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    groups = connected_components(links, stages)
    grouped = nodes.drop("vector").join(groups, "node", "left").join(counts, "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("component", "node"))
    least = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "group").select(
        "k1", "k2", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = F.col("vector").isNull()
    found = rows.join(named, ["k1", "k2"], "left").select(
        "vec_id",
        F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    result = stages.write(found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
    stages.drop(nodes, cells, likely, links)
    return result


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
