"""Tokenized corpora on disk: one searchable file of token ids per shard.

Documents are ordered by id, encoded, ended with an end token each, and cut into
shards of whole documents.  Every shard is one Parquet file with a single row: its
documents, where each ends, and a wavelet matrix of all their tokens.  The files
can be read back in full, or searched without decoding them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.bpe import Encoder, Merges, read_vocabulary
from staffcast.llm.wavelet import WaveletMatrix
from staffcast.operators.joins import bounded_broadcast
from staffcast.session import Stages, scratch_path

END_ID = 0
# A shard is closed once it holds this many tokens, so a task's memory is bounded by them and its longest document.
SHARD_TOKENS = 1 << 22
# The shards of a task are numbered from its partition's number times this.
SHARDS_OF_TASK = 1 << 32

_SHARD = "shard long, n_ids long, doc_ids array<long>, ends array<long>, planes array<binary>, counts array<array<int>>"


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(Merges(vocabulary))


def _shard_row(number: int, doc_ids: list[int | None], documents: list[np.ndarray]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(documents))
    ends = np.cumsum([len(ids) for ids in documents])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([number]),
            pa.array([matrix.size]),
            pa.array([doc_ids], pa.list_(pa.int64())),
            pa.array([ends], pa.list_(pa.int64())),
            pa.array([matrix.planes], pa.list_(pa.binary())),
            pa.array([matrix.counts], pa.list_(pa.list_(pa.int32()))),
        ],
        names=["shard", "n_ids", "doc_ids", "ends", "planes", "counts"],
    )


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (columns ``doc_id``, ``text``) into a new folder ``path``.

    Documents stand in ascending order of ``doc_id``, null ids first and equal ids by
    text.  A null or empty text is its end token alone.  A document is never split, so
    one longer than ``shard_tokens`` makes a larger shard.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(shared.value), np.array([end_id], dtype=np.uint32)
        number = TaskContext.get().partitionId() * SHARDS_OF_TASK
        doc_ids, documents, size = [], [], 0
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, parts in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts), strict=True):
                doc_ids.append(doc_id)
                documents.append(np.concatenate([*parts, end]))
                size += len(documents[-1])
                if size >= shard_tokens:
                    yield _shard_row(number, doc_ids, documents)
                    number, doc_ids, documents, size = number + 1, [], [], 0
        if documents:
            yield _shard_row(number, doc_ids, documents)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id", F.substring("text", 1, 64)).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, _SHARD).write.option("maxRecordsPerFile", 1).parquet(path)


def _shard_starts(files: DataFrame) -> DataFrame:
    """The number of tokens before each shard.

    Only one row per writing task passes through a single window.
    """
    sizes = files.select("shard", "n_ids", F.floor(F.col("shard") / SHARDS_OF_TASK).alias("task"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    tasks = sizes.groupBy("task").agg(F.sum("n_ids").alias("n"))
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before.orderBy("task")), F.lit(0)).alias("of_task"))
    within = F.coalesce(F.sum("n_ids").over(before.partitionBy("task").orderBy("shard")), F.lit(0))
    return sizes.withColumn("within", within).join(tasks, "task").select("shard", (F.col("of_task") + F.col("within")).alias("shard_start"))


def _per_shard(files: DataFrame, found: Callable[[dict, WaveletMatrix], dict[str, pa.Array]], schema: str) -> DataFrame:
    """What ``found`` returns for each shard, with the shard's number."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                counts = [c.values.to_numpy() for c in row["counts"]]
                columns = found(row, WaveletMatrix(row["n_ids"].as_py(), row["planes"].as_py(), counts))
                size = len(next(iter(columns.values())))
                yield pa.RecordBatch.from_pydict({"shard": pa.array(np.full(size, row["shard"].as_py())), **columns})

    return files.mapInArrow(search, f"shard long, {schema}")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files in ``path``: ``doc_id``, ``start`` (tokens of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), both with the end token."""

    def documents(row: dict, matrix: WaveletMatrix) -> dict[str, pa.Array]:
        ids, ends = memoryview(matrix.ids()), row["ends"].values.to_numpy()
        starts = np.concatenate([[0], ends[:-1]])
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        return {
            "doc_id": row["doc_ids"].values,
            "start": pa.array(starts),
            "n_tokens": pa.array(ends - starts),
            "ids_crc32": pa.array(sums, pa.int64()),
        }

    files = spark.read.parquet(path)
    rows = _per_shard(files, documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    found = rows.join(bounded_broadcast(_shard_starts(files)), "shard")
    return found.select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the files: ``token_id``, ``n``."""

    def counts(row: dict, matrix: WaveletMatrix) -> dict[str, pa.Array]:
        return {"token_id": pa.array(tokens, pa.int32()), "n": pa.array([matrix.count(t) for t in tokens], pa.int64())}

    found = _per_shard(spark.read.parquet(path), counts, "token_id int, n long")
    return found.groupBy("token_id").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token``: ``doc_id`` and ``place`` in the document, from 0."""

    def places(row: dict, matrix: WaveletMatrix) -> dict[str, pa.Array]:
        found, ends = matrix.places(token), row["ends"].values.to_numpy()
        document = np.searchsorted(ends, found, side="right")
        starts = np.concatenate([[0], ends[:-1]])
        return {"doc_id": row["doc_ids"].values.take(pa.array(document)), "place": pa.array(found - starts[document])}

    return _per_shard(spark.read.parquet(path), places, "doc_id long, place long").drop("shard")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token files and return what the files hold of each."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), read_vocabulary(), path)
    return Stages(spark, "token-files").write(read_token_files(spark, path))
