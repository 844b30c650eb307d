"""Alignment of two tokenizers over the same texts.

Both cut a text into tokens, but at different places.  Where a token of each ends at
the same byte, the text can be cut for both, so the common ends slice it into the
smallest groups of tokens that cover the same bytes.  Tokens of one group are linked;
how many documents link two ids tells how well they translate into each other.

Both tokenizers always cut where a word is followed by a space.  So a text is taken
apart there, and each distinct part is aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.bpe import Encoder, Merges, read_vocabulary
from staffcast.operators.joins import bounded_broadcast
from staffcast.session import Stages

PIECES_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# A part starts with a space that follows other text than white space; space at the end of a text stays with its last word.
PART = re.compile(r" \s*\S*(?:[^\S ]+\s*\S*)*(?: \s*\Z)?")
# Texts aligned together, and the parts that each worker remembers; its memory is emptied when full.
ROWS_TOGETHER, REMEMBERED_PARTS, REMEMBERED_LINKS = 256, 1 << 19, 1 << 23
# A group with more links than this is reduced to its distinct ids before they are paired.
CROWDED = 64
# Counts of id pairs are broadcast up to this many, about 100 MB.
COUNT_ROWS = 2_000_000


class _Tokenizer:
    """Ids of texts that start with a space: those of all texts in one array, and how
    many each text has.  Also the bytes and the decimal name of each id."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = token_bytes
        self.sizes = np.array([len(b) for b in token_bytes])
        self.names = [str(i) for i in range(len(token_bytes))]

    def gives_back(self, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether the tokens of each text have exactly its bytes."""
        ends = np.concatenate([[0], np.cumsum(counts)])
        found = b"".join(map(self.token_bytes.__getitem__, ids.tolist()))
        places = np.concatenate([[0], np.cumsum(self.sizes[ids])])[ends].tolist()
        if found == b"".join(texts) and np.diff(places).tolist() == list(map(len, texts)):
            return np.ones(len(texts), dtype=bool)
        return np.array([found[i:j] == text for (i, j), text in zip(pairwise(places), texts, strict=True)])


class ByteTokenizer(_Tokenizer):
    """Byte-level BPE; strings of special tokens are plain text."""

    def __init__(self, vocabulary: str):
        merges = Merges(vocabulary)
        merges.special = {}
        self._encoder = Encoder(merges)
        super().__init__(merges.token_bytes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [list(ids) for ids in self._encoder.encode_all(texts)]
        counts = np.array([sum(map(len, ids)) for ids in found])
        return np.concatenate(list(chain.from_iterable(found))).astype(np.int64), counts


class PieceTokenizer(_Tokenizer):
    """BPE over characters, which writes spaces as signs and falls back to bytes."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        pieces = self._model.id_to_piece(list(ids))
        if any(WORD_START in piece.lstrip(WORD_START) for piece in pieces):
            raise ValueError("pieces must not span words")
        super().__init__([
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(WORD_START, " ").encode("utf-8")
            for i, piece in zip(ids, pieces, strict=True)
        ])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._model.encode([text[1:] for text in texts], num_threads=1)  # it adds the space itself
        return np.fromiter(chain.from_iterable(found), dtype=np.int64), np.array(list(map(len, found)))


def common_cuts(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each list stand before each common end, from 0 on."""
    index_a = dict(zip(ends_a, range(1, len(ends_a) + 1), strict=True))
    index_b = dict(zip(ends_b, range(1, len(ends_b) + 1), strict=True))
    common = sorted(index_a.keys() & index_b.keys())
    return [0, *map(index_a.__getitem__, common)], [0, *map(index_b.__getitem__, common)]


def _linked(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """The links of all groups in order: group, both ids, and how often they occur in it.

    Ids of a crowded group are made distinct first, so that a long stretch without common
    ends costs no more than its different ids.
    """
    n_b = np.diff(cuts_b)
    links = np.diff(cuts_a) * n_b
    plain = np.flatnonzero(links <= CROWDED)
    sizes = links[plain]
    group = np.repeat(plain, sizes)
    place = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [(group, a[cuts_a[group] + place // n_b[group]], b[cuts_b[group] + place % n_b[group]], np.ones_like(group))]
    for g in np.flatnonzero(links > CROWDED):
        ids_a, times_a = np.unique(a[cuts_a[g] : cuts_a[g + 1]], return_counts=True)
        ids_b, times_b = np.unique(b[cuts_b[g] : cuts_b[g + 1]], return_counts=True)
        times = np.outer(times_a, times_b).ravel()
        found.append((np.full(len(times), g), np.repeat(ids_a, len(ids_b)), np.tile(ids_b, len(ids_a)), times))
    columns = [np.concatenate(column) for column in zip(*found, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return tuple(column[order] for column in columns)


class Aligner:
    """Aligns texts, and remembers how their parts align."""

    def __init__(self, one: _Tokenizer, two: _Tokenizer):
        self._one, self._two = one, two
        self.n_pairs = len(one.sizes) * len(two.sizes)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups: list[str] = []
        # Per part: tokens of both, groups, links, and whether a tokenizer changed its text.
        self._sums = np.zeros((REMEMBERED_PARTS, 5), dtype=np.int64)
        self._bounds = np.zeros(REMEMBERED_PARTS + 1, dtype=np.int64)
        self._links = np.zeros((2, 1 << 16), dtype=np.int64)

    def _learn(self, parts: list[str]) -> None:
        """Align new parts as if they were one text, which is cut at their ends for both."""
        whole = [part.encode("utf-8") for part in parts]
        (a, counts_a), (b, counts_b) = self._one.encode(parts), self._two.encode(parts)
        fits = self._one.gives_back(a, counts_a, whole) & self._two.gives_back(b, counts_b, whole)
        a, b = a[np.repeat(fits, counts_a)], b[np.repeat(fits, counts_b)]
        counts_a, counts_b = counts_a * fits, counts_b * fits
        cuts_a, cuts_b = common_cuts(np.cumsum(self._one.sizes[a]).tolist(), np.cumsum(self._two.sizes[b]).tolist())
        names_a, names_b = ([t.names[i] for i in ids.tolist()] for t, ids in ((self._one, a), (self._two, b)))
        names = [
            f"{names_a[i]}|{names_b[k]}" if j - i == m - k == 1 else f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}"
            for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False)
        ]
        # How many groups the parts up to each one have.
        groups = np.searchsorted(cuts_a, np.concatenate([[0], np.cumsum(counts_a)]))
        group, ids_a, ids_b, times = _linked(a, b, np.array(cuts_a), np.array(cuts_b))
        ends = np.searchsorted(group, groups)
        n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[ends])

        first, last = len(self._known), len(self._known) + len(parts)
        self._known.update(zip(parts, range(first, last), strict=True))
        self._groups += [";".join(names[i:j]) for i, j in pairwise(groups.tolist())]
        if last > len(self._sums):  # one block of texts can hold more than is remembered
            self._sums = np.concatenate([self._sums, np.zeros((last - len(self._sums), 5), dtype=np.int64)])
            self._bounds = np.concatenate([self._bounds, np.zeros(last + 1 - len(self._bounds), dtype=np.int64)])
        self._sums[first:last] = np.stack([counts_a, counts_b, np.diff(groups), n_links, ~fits], axis=1)
        start = int(self._bounds[first])
        self._bounds[first + 1 : last + 1] = start + ends[1:]
        while start + len(times) > self._links.shape[1]:
            self._links = np.concatenate([self._links, np.zeros_like(self._links)], axis=1)
        self._links[:, start : start + len(times)] = ids_a * len(self._two.sizes) + ids_b, times

    def align_all(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its sums and the digest of its groups; then the distinct linked
        pairs of all texts: the text, the pair as one number, and how often it is linked."""
        parts = [PART.findall(" " + text) if text else [] for text in texts]
        distinct = set(chain.from_iterable(parts))
        new = [part for part in distinct if part not in self._known]
        if len(self._known) + len(new) > REMEMBERED_PARTS or self._bounds[len(self._known)] > REMEMBERED_LINKS:
            self._forget()
            new = list(distinct)
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self._known.__getitem__, chain.from_iterable(parts)), dtype=np.int64)
        ends = np.cumsum([0, *map(len, parts)])
        sums = np.concatenate([np.zeros((1, 5), dtype=np.int64), np.cumsum(self._sums[numbers], axis=0)])
        sums = sums[ends[1:]] - sums[ends[:-1]]
        changed = sums[:, 4] > 0
        sums[changed] = 0
        groups = [";".join(map(self._groups.__getitem__, numbers[i:j].tolist())) for i, j in pairwise(ends)]
        digests = [
            hashlib.sha256(g.encode("ascii")).hexdigest() if n else "" for g, n in zip(groups, sums[:, 0], strict=True)
        ]
        text = np.repeat(np.arange(len(texts)), np.diff(ends))
        kept = ~changed[text]
        seen, repeats = np.unique(text[kept] * len(self._known) + numbers[kept], return_counts=True)
        text, number = np.divmod(seen, max(1, len(self._known)))
        first, sizes = self._bounds[number], self._bounds[number + 1] - self._bounds[number]
        place = np.arange(int(sizes.sum())) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        pairs, times = self._links[:, place]
        keys, which = np.unique(np.repeat(text, sizes) * self.n_pairs + pairs, return_inverse=True)
        times = np.bincount(which, weights=times * np.repeat(repeats, sizes), minlength=len(keys)).astype(np.int64)
        return sums, digests, *np.divmod(keys, self.n_pairs), times


@lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(ByteTokenizer(vocabulary), PieceTokenizer(model))


_ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)


def align_tokenizers(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Align a byte-level and a piece tokenizer over ``docs`` (columns ``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, the tokens ``n_a`` and ``n_b`` of
    both, ``n_groups``, ``n_links`` (pairs of tokens that share a group), ``n_best``
    (links whose id pair is linked in as many documents as any pair of its first id),
    ``count_sum`` (documents that link the pair, summed over links) and
    ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``.

    Texts are read with a space before them.  A text that is null or empty, or that one
    tokenizer does not give back exactly, has no tokens: zeros and an empty digest.
    """
    spark = docs.sparkSession
    stages = Stages(spark, "alignment")
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(at, ROWS_TOGETHER)
                sums, digests, text, pairs, times = aligner.align_all([t or "" for t in part.column("text").to_pylist()])
                ends = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + part.num_rows)),
                        part.column("doc_id"),
                        *map(pa.array, sums.T[:4]),
                        pa.array(digests, pa.string()),
                        *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs, times)),
                    ],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )
                row += part.num_rows

    rows = stages.write(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, _ALIGNED))
    ids_b = len(sentencepiece.SentencePieceProcessor(model_proto=model))
    counts = stages.write(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")))
    first_id = F.floor(F.col("pair") / ids_b).alias("first_id")
    # One row per id of the first vocabulary.
    highest = F.broadcast(counts.groupBy(first_id).agg(F.max("n").alias("highest")))
    rated = counts.select("*", first_id).join(highest, "first_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times")))
    sums = (
        links.join(bounded_broadcast(rated, COUNT_ROWS), F.col("pairs") == F.col("pair"))
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    )
    kept = rows.drop("pairs", "times").join(sums, "row", "left")
    result = stages.write(kept.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    ))
    stages.drop(rows, counts)
    return result


def read_pieces(path: str | None = None) -> bytes:
    """Content of a piece tokenizer's model file; by default that in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of the byte-level and the piece tokenizer over all ``documents``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return align_tokenizers(docs, read_vocabulary(), read_pieces())
