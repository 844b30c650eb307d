"""Removal of byte strings that occur more than once in a corpus.

Prefix doubling ranks all positions of a text by strings of growing length and
drops a position as soon as its string is unique.  Here the first rounds run on
few positions only.  Anchors are the places whose next bytes have the least hash
within ``SPACING`` bytes; equal strings have equal anchors, and every string of
``LENGTH`` bytes holds one in its first ``SPACING``.  Anchors are ranked by the
string that must follow them in any repeated one, which settles nearly all of the
text.  Only around anchors that are not unique are strings of the full length
ranked, by sorting them next to each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.minhash import text_key
from staffcast.llm.words import mix, random_words, text_blocks
from staffcast.session import Stages

LENGTH = 200
SPACING = 100
# What surely follows an anchor within a repeated string.
FOLLOWING = LENGTH - SPACING + 1
# Bytes around an anchor that any string of LENGTH bytes with this anchor can cover.
AROUND = SPACING - 1 + LENGTH
# Places ranked together at full length.
PLACES_AT_ONCE = 20_000
# Rows of whole texts turned into Python objects together.
ROWS_AT_ONCE = 100

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = random_words(256, seed=31)


def _extreme(values: np.ndarray, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """The least or greatest of each ``SPACING`` values in a row, from each place on."""
    padded = np.full(-(-(len(values) + SPACING) // SPACING) * SPACING, fill, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, SPACING)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: len(values)], ahead[SPACING - 1 : SPACING - 1 + len(values)])


def _fingerprints(raw: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``size`` bytes from each start."""
    with np.errstate(over="ignore"):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_VALUES[raw] * _powers(_BASE, len(raw)))])
        # Dividing by the power of the start makes equal strings equal wherever they are.
        return mix((sums[starts + size] - sums[starts]) * _powers(_INVERSE, len(raw) + 1)[starts])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of a base, from 1 on, modulo 2 to the 64th."""
    powers = np.full(n, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def find_anchors(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Anchors of texts of at least ``LENGTH`` bytes that are followed by enough text."""
    if len(raw) < LENGTH:
        return np.zeros(0, dtype=np.int64)
    padded = np.concatenate([raw, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    eight = sum(padded[i : i + len(raw)] << np.uint64(8 * i) for i in range(8))
    hashes = mix(eight)
    top = np.uint64(np.iinfo(np.uint64).max)
    least = _extreme(hashes, np.minimum, top)
    highest = _extreme(least[::-1], np.maximum, np.uint64(0))[::-1]
    anchors = np.flatnonzero(highest == hashes)
    row = np.searchsorted(offsets, anchors, side="right") - 1
    return anchors[(anchors + FOLLOWING <= offsets[row + 1]) & (offsets[row + 1] - offsets[row] >= LENGTH)]


def _needed(raw: np.ndarray, offsets: np.ndarray, at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Which anchors to rank: all but those deep in a periodic run.

    A run that repeats a few bytes over and over has an anchor in each period, all
    followed by the same string.  Strings within the run repeat each other, and the
    first two of these anchors are enough to find the run again.
    """
    needed = np.ones(len(at), dtype=bool)
    order = np.lexsort((at, following))
    here, before = order[1:], order[:-1]
    row = np.searchsorted(offsets, at, side="right") - 1
    period = at[here] - at[before]
    deep = (following[here] == following[before]) & (period <= SPACING) & (row[here] == row[before])
    deep &= (at[here] - 2 * period >= offsets[row[here]]) & (at[here] + LENGTH <= offsets[row[here] + 1])
    here, period = here[deep], period[deep]
    if len(here):
        size = LENGTH + period
        first, second = (_fingerprints(raw, at[here] - n * period, size) for n in (2, 1))
        needed[here[first == second]] = False
    return needed


def _periodic_runs(raw: np.ndarray, at: np.ndarray, following: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Anchor, start and end of runs whose strings of ``LENGTH`` bytes all occur again one period on or back."""
    order = np.lexsort((at, following))
    period = np.diff(at[order])
    for i in np.flatnonzero((following[order[1:]] == following[order[:-1]]) & (period <= SPACING)).tolist():
        start, end, size = int(at[order[i]]), int(at[order[i + 1]]), LENGTH
        while end < len(raw):
            ahead = raw[end : end + size]
            same = raw[end - period[i] : end - period[i] + len(ahead)] == ahead
            if not same.all():
                end += int(np.argmin(same))
                break
            end, size = end + len(ahead), 2 * size
        if end - start >= LENGTH + period[i]:
            yield int(order[i]), start, end


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, raw, offsets in text_blocks(batch.column("text")):
            at = find_anchors(raw, offsets)
            if len(at):
                following = _fingerprints(raw, at, FOLLOWING)
                needed = _needed(raw, offsets, at, following)
                at, following = at[needed], following[needed]
                row = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(following.view(np.int64)),
                        batch.column("k").take(pa.array(first + row)),
                        pa.array(at - offsets[row]),
                    ],
                    names=["following", "k", "at"],
                )


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as Python objects of many texts take much memory."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor of a list, and where they start; periodic runs have an end instead of bytes."""
    for batch in _few_rows(batches):
        for key, text, anchors in zip(*(batch.column(c).to_pylist() for c in ("k", "text", "anchors")), strict=True):
            data, at = text.encode("utf-8"), np.array(sorted(anchors))
            raw = np.frombuffer(data, dtype=np.uint8)
            following = _fingerprints(raw, at, FOLLOWING)
            starts = np.maximum(at - SPACING + 1, 0)
            around = [data[s : a + LENGTH] for s, a in zip(starts.tolist(), at.tolist(), strict=True)]
            runs = list(_periodic_runs(raw, at, following))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([following, following[np.array([i for i, *_ in runs], dtype=np.int64)]]).view(np.int64)),
                    pa.array([key] * (len(at) + len(runs)), batch.schema.field("k").type),
                    pa.array(starts.tolist() + [start for _, start, _ in runs], pa.int64()),
                    pa.array([None] * len(at) + [end for *_, end in runs], pa.int64()),
                    pa.array(around + [None] * len(runs), pa.binary()),
                ],
                names=["following", "k", "start", "end", "bytes"],
            )


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of starts whose strings occur at another place, from rows sorted by ``following``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= PLACES_AT_ONCE:
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = rows.column("following").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if whole:
                yield from _runs(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield from _runs(pa.Table.from_batches(held))


def _runs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    runs = rows.filter(pc.and_(pc.is_valid(rows.column("end")), pc.equal(rows.column("copies"), 1)))
    yield from runs.select(["k", "start", "end"]).to_batches()
    rows = rows.filter(pc.is_null(rows.column("end")))
    if rows.num_rows == 0:
        return
    column = rows.column("bytes").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    counts = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    if len(owner) == 0:
        return
    strings = _fingerprints(raw, bounds[owner] + inner, LENGTH)
    texts = rows.column("k").combine_chunks()
    keys = np.bitwise_xor(*(pc.struct_field(texts, name).to_numpy() for name in ("a", "b")))[owner]
    starts = rows.column("start").to_numpy()[owner] + inner
    copies = rows.column("copies").to_numpy()[owner]
    # Neighbouring anchors see the same starts, so a string repeats if it has two different places.
    with np.errstate(over="ignore"):
        places = mix(keys.view(np.uint64) ^ mix(starts.astype(np.uint64)))
    order = np.argsort(strings)
    strings, places = strings[order], places[order]
    group = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
    several = np.minimum.reduceat(places, group) != np.maximum.reduceat(places, group)
    found = np.zeros(len(order), dtype=bool)
    found[order] = np.repeat(several, np.diff(np.append(group, len(order))))
    found &= copies == 1  # texts with copies go whole
    edge = np.diff(found.astype(np.int8), prepend=0, append=0)
    edge[1:-1][(owner[1:] != owner[:-1]) & found[1:] & found[:-1]] = 2
    opens, closes = np.flatnonzero(edge[:-1] > 0), np.flatnonzero((edge[1:] == -1) | (edge[1:] == 2))
    yield pa.RecordBatch.from_arrays(
        [texts.take(pa.array(owner[opens])), pa.array(starts[opens]), pa.array(starts[closes] + LENGTH)],
        names=["k", "start", "end"],
    )


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans that neither overlap nor touch and cover the same bytes."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_rows(batches):
        rows = []
        for text, copies, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "copies", "spans")), strict=True):
            data = (text or "").encode("utf-8")
            whole = copies > 1 and len(data) >= LENGTH
            removed = [(0, len(data))] if whole else merge_spans([(s["start"], s["end"]) for s in spans or []])
            kept, at = hashlib.sha256(), 0
            for start, end in removed:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in removed), len(removed), kept.hexdigest(), removed))
        sizes, cut, number, digests, removed = zip(*rows, strict=True) if rows else ((),) * 5
        spans = [[{"start": a, "end": b} for a, b in r] for r in removed]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                *(pa.array(c, pa.int64()) for c in (sizes, cut, number)),
                pa.array(digests, pa.string()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"],
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Find all bytes of ``text`` in a string of ``LENGTH`` bytes that also starts elsewhere.

    Reads ``doc_id`` and ``text`` of ``docs``.  Returns one row per row:
    ``doc_id``; ``n_bytes`` of the text in UTF-8; ``n_removed`` and ``n_spans``
    of the maximal runs of such bytes; ``kept_sha256`` of all other bytes; and
    ``removed``, the runs.  Matches never cross documents.  Null and short texts
    keep all they have; texts that occur twice lose everything.
    """
    stages = Stages(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key("text").alias("k"))
    key = "k struct<a:long,b:long>"
    copies = stages.write(docs.groupBy("k").agg(F.count("*").alias("copies")))
    anchors = docs.select("k", "text").mapInArrow(_anchors, f"following long, {key}, at long")
    place = F.xxhash64("k", "at")
    shared = stages.write(
        anchors.groupBy("following")
        .agg(F.min(place).alias("one"), F.max(place).alias("other"))
        .filter("one <> other")
        .select("following")
    )
    wanted = anchors.join(shared, "following", "left_semi").groupBy("k").agg(F.collect_set("at").alias("anchors"))
    # One row of each text: copies of it hold nothing new.
    texts = docs.select("k", "text").join(wanted, "k").dropDuplicates(["k"])
    around = texts.mapInArrow(_surroundings, f"following long, {key}, start long, end long, bytes binary").join(copies, "k")
    spans = stages.write(
        around.repartition("following")
        .sortWithinPartitions("following")
        .mapInArrow(_repeated, f"{key}, start long, end long")
        .groupBy("k")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    known = copies.join(spans, "k", "left")
    result = docs.join(known, "k").select("doc_id", "text", "copies", "spans")
    return result.mapInArrow(
        _cut,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "removed array<struct<start:bigint,end:bigint>>",
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings cover of all ``documents``."""
    return repeated_spans(spark.read.parquet(os.path.join(data_dir, "documents.parquet"))).drop("removed")
