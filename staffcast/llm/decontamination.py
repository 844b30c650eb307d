"""Documents that repeat items of a benchmark, exactly or with small edits.

The CGK embedding walks through a text letter by letter and writes down the letter
it stands on at each step; a random bit of that letter and step decides whether it
moves on.  Two texts that differ by few edits write nearly the same, because their
walks fall back into step.  So edit distance becomes Hamming distance, and equality
at randomly sampled steps finds near copies.

Items have a walk from each of their letters, documents from every few letters, so a
passage gets many tries wherever it stands.  Each table repeats this with other
random bits.  Tables are added until damaged copies of the items are found as often
as the target recall asks.  Candidates are confirmed by the exact edit distance of
the whole item.

Exact copies do not depend on walks: the first words of each item are looked up
at every word of a document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffcast.llm.words import ALPHANUMERIC, find_words, hash_words, random_words, text_blocks

# Edits, in percent of an item's characters, up to which a passage repeats it.
EDIT_PERCENT = 15
# Share of copies with that many edits that the walks must find, and the most tables
# for it: a benchmark of very short items may not reach it.
TARGET_RECALL, MOST_TABLES = 0.95, 12
# Items whose damaged copies measure the recall.
MEASURED_ITEMS = 500
# Items of fewer words must occur word for word, as near ones occur by chance.
LEAST_WORDS = 8
# One or two words occur in any text and are never reported.
LEAST_EXACT_WORDS = 3
# Documents start a walk at every so many letters.
STRIDE = 4
# Three of five steps of a walk are sampled. Walks grow with the letters of all items, so
# that chance matches stay as rare: so many steps, and one more per doubling.
LEAST_STEPS = 22
# An edit destroys up to this many of the letter sequences of this length.
GRAM = 4
GRAM_CODES = 1 << 14
# Candidates whose places differ by less are confirmed together.
NEARBY = 32
# Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 5_000
# Walks taken together, so that their state stays in the processor's cache.
WALKS_AT_ONCE = 8_192
# Candidates handled together, which bounds memory.
CANDIDATES_AT_ONCE = 4_096

_PLACES = random_words(LEAST_WORDS, seed=15) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _ranges(first: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``first[i]``, ``first[i] + step``, ... with ``counts[i]`` numbers for each i."""
    before = np.cumsum(counts) - counts
    return np.repeat(first - before * step, counts) + np.arange(int(counts.sum())) * step


def _letters(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters and digits of each row with a zero after it, the byte that
    each came from, and where rows begin among them.

    A letter outside ASCII counts once: its last byte stands for it.
    """
    last = ALPHANUMERIC[raw]
    last[:-1] &= (raw[1:] & 0xC0) != 0x80
    source = np.flatnonzero(last)
    ends = np.searchsorted(source, offsets[1:])
    letters = np.insert(_LOWER[raw[source]], ends, 0)
    first = np.concatenate([[0], ends + np.arange(1, len(offsets))])
    return letters, np.insert(source, ends, offsets[1:]), first


class Walks:
    """One table: random bits that move walks on, and the steps that it samples."""

    def __init__(self, steps: int, seed: int):
        self.values = random_words(steps * 256, seed=1000 + seed).reshape(steps, 256)
        self.values[:, 0] >>= np.uint64(1)  # a walk stays at the end of its row
        self.sampled = set(np.random.default_rng(seed).choice(steps, size=steps * 3 // 5, replace=False).tolist())

    def keys(self, letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key of the walk from each start, and whether it stayed within the row."""
        keys = np.zeros(len(starts), dtype=np.uint64)
        inside = np.zeros(len(starts), dtype=bool)
        for i in range(0, len(starts), WALKS_AT_ONCE):
            part = slice(i, i + WALKS_AT_ONCE)
            at, key = starts[part].copy(), keys[part]
            for step, values in enumerate(self.values):
                value = values[letters[at]]
                if step in self.sampled:
                    key += value
                value >>= np.uint64(63)
                at += value.view(np.int64)
            inside[part] = letters[at] != 0
        return keys, inside


class Places:
    """Numbers filed under 64-bit keys, looked up for many keys at once."""

    def __init__(self, keys: np.ndarray, numbers: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.numbers = keys[order], numbers[order].astype(np.int32)
        # Most keys of a document are not here; one bit of a table settles that.
        self.shift = np.uint64(64 - max(16, (16 * len(keys)).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.seen[self.keys >> self.shift] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each index of ``keys`` beside each number filed under its key."""
        hits = np.flatnonzero(self.seen[keys >> self.shift])
        low = np.searchsorted(self.keys, keys[hits], side="left")
        counts = np.searchsorted(self.keys, keys[hits], side="right") - low
        return np.repeat(hits, counts), self.numbers[_ranges(low, counts)]


def _runs(words: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of the next 1, 2, ... ``LEAST_WORDS`` words from each word on."""
    keys = np.zeros(len(words), dtype=np.uint64)
    for i, factor in enumerate(_PLACES):
        keys[: max(len(words) - i, 0)] += words[i:] * factor
        yield keys


def _grams(letters: np.ndarray) -> np.ndarray:
    """A code below ``GRAM_CODES`` for the ``GRAM`` letters from each letter on."""
    padded = np.append(letters, np.zeros(GRAM - 1, dtype=np.uint8)).astype(np.uint32)
    codes = np.zeros(len(letters), dtype=np.uint32)
    for i in range(GRAM):
        codes = codes * np.uint32(0x01000193) + padded[i : i + len(letters)]
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - (GRAM_CODES - 1).bit_length())


def _normal(text: str) -> str:
    """Lower-case words of ``text``, separated by single spaces."""
    raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    spaced = np.where(ALPHANUMERIC[raw], raw, 0x20).astype(np.uint8).tobytes().decode("utf-8", "ignore")
    return " ".join(spaced.lower().split())


def edit_distance_within(item: str, passage: str) -> int:
    """Least edits that turn ``item`` into some part of ``passage``.

    One column of the table of distances is two numbers with a bit for each letter
    of ``item``: where the distance grows by one, and where it falls.
    """
    if not item:
        return 0
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    grows, falls = every, 0
    least = edits = len(item)
    for letter in passage:
        same = places.get(letter, 0)
        level = (((same & grows) + grows) ^ grows) | same
        right_grows = falls | (every & ~(level | grows))
        right_falls = grows & level
        if right_grows & last:
            edits += 1
        elif right_falls & last:
            edits -= 1
            if edits < least:
                least = edits
        right_grows = right_grows << 1 & every
        right_falls = right_falls << 1 & every
        grows = right_falls | (every & ~(same | falls | right_grows))
        falls = right_grows & (same | falls)
    return least


def _damage(letters: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """``letters`` with so many letters replaced, inserted or deleted."""
    damaged = letters.tolist()
    for kind, place, letter in zip(
        rng.integers(3, size=edits), rng.random(edits), rng.integers(0x61, 0x7B, size=edits), strict=True
    ):
        at = int(place * len(damaged))
        damaged[at : at + (kind != 1)] = [int(letter)] if kind != 2 else []
    return np.array([*damaged, 0], dtype=np.uint8)


class Items:
    """Benchmark items with the keys of their walks."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.texts, self.words, letters, runs = [], [], [], [], []
        for item_id, text in items:
            raw = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
            bounds = np.array([0, len(raw)])
            words = hash_words(raw, *find_words(raw, bounds, ALPHANUMERIC))
            if len(words) < LEAST_EXACT_WORDS:
                continue
            *_, run = islice(_runs(words), len(words))
            runs.append(run[0])
            self.ids.append(item_id)
            self.texts.append(_normal(text))
            self.words.append(words)
            letters.append(_letters(raw, bounds)[0] if len(words) >= LEAST_WORDS else np.zeros(1, dtype=np.uint8))
        self.runs = Places(np.array(runs, dtype=np.uint64), np.arange(len(runs)))
        self.most = np.array([EDIT_PERCENT * len(text) // 100 for text in self.texts], dtype=np.int64)
        self.sizes = np.array([len(x) - 1 for x in letters], dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes + 1)])
        # Grams of an item that stay whole whatever edits it allows.
        self.whole_grams = self.sizes - GRAM + 1 - self.most * GRAM
        self.grams = np.zeros((len(letters), GRAM_CODES // 8), dtype=np.uint8)
        for grams, own in zip(self.grams, letters, strict=True):
            codes = _grams(own)
            np.bitwise_or.at(grams, codes >> 3, (1 << (codes & 7)).astype(np.uint8))
        self.tables: list[tuple[Walks, Places]] = []
        self._add_tables(letters)

    def _add_tables(self, letters: list[np.ndarray]) -> None:
        """Add tables until enough damaged copies of the items are found."""
        near = np.flatnonzero(self.sizes)
        if not len(near):
            return
        joined = np.concatenate(letters)
        steps = LEAST_STEPS + len(joined).bit_length()
        rng = np.random.default_rng(17)
        missed = [
            (item, _damage(letters[item][:-1], int(self.most[item]), rng))
            for item in near[:: -(-len(near) // MEASURED_ITEMS)].tolist()
        ]
        allowed = (1 - TARGET_RECALL) * len(missed)
        while len(self.tables) < MOST_TABLES and (not self.tables or len(missed) > allowed):
            walks = Walks(steps, seed=len(self.tables))
            starts = np.flatnonzero(joined)
            keys, inside = walks.keys(joined, starts)
            places = Places(keys[inside], starts[inside])
            self.tables.append((walks, places))
            still = []
            for item, copy in missed:
                _, found = places.find(walks.keys(copy, np.arange(0, len(copy), STRIDE))[0])
                if not np.any((found >= self.first[item]) & (found < self.first[item + 1])):
                    still.append((item, copy))
            missed = still

    def matches(self, column: pa.Array) -> Iterator[dict[int, int]]:
        """For each text, the items that it repeats and the edits between them."""
        for _, raw, offsets in text_blocks(column):
            found: list[dict[int, int]] = [{} for _ in offsets[1:]]
            self._find_copies(raw, offsets, found)
            self._find_near_copies(raw, offsets, found)
            yield from found

    def _find_copies(self, raw: np.ndarray, offsets: np.ndarray, found: list[dict[int, int]]) -> None:
        starts, ends = find_words(raw, offsets, ALPHANUMERIC)
        words = hash_words(raw, starts, ends)
        first = np.searchsorted(starts, offsets)
        for run in islice(_runs(words), LEAST_EXACT_WORDS - 1, None):
            at, items = self.runs.find(run)
            rows = np.searchsorted(first, at, side="right") - 1
            for row, item, place in zip(rows.tolist(), items.tolist(), at.tolist(), strict=True):
                own = self.words[item]
                if np.array_equal(words[place : min(place + len(own), first[row + 1])], own):
                    found[row][self.ids[item]] = 0

    def _find_near_copies(self, raw: np.ndarray, offsets: np.ndarray, found: list[dict[int, int]]) -> None:
        letters, source, first = _letters(raw, offsets)
        starts = _ranges(first[:-1], -(-np.diff(first) // STRIDE), STRIDE)
        width = len(letters) // NEARBY + 1
        candidates = [np.zeros(0, dtype=np.int64)]
        for walks, places in self.tables:
            at, numbers = places.find(walks.keys(letters, starts)[0])
            items = np.searchsorted(self.first, numbers, side="right") - 1
            rows = np.searchsorted(first, starts[at], side="right") - 1
            begin = np.maximum(starts[at] - (numbers - self.first[items]), first[rows])
            candidates.append(np.unique((rows * len(self.ids) + items) * width + begin // NEARBY))
        candidates = np.unique(np.concatenate(candidates))
        grams = _grams(letters) if len(candidates) else None
        for i in range(0, len(candidates), CANDIDATES_AT_ONCE):
            pairs, near = np.divmod(candidates[i : i + CANDIDATES_AT_ONCE], width)
            rows, items = np.divmod(pairs, len(self.ids))
            low = np.maximum(near * NEARBY - self.most[items], first[rows])
            high = np.minimum((near + 1) * NEARBY + self.sizes[items] + self.most[items], first[rows + 1] - 1)
            codes = grams[_ranges(low, high - low)]
            shared = self.grams[np.repeat(items, high - low), codes >> 3] >> (codes & 7) & 1
            # A copy is at most so long; the most shared grams in any such stretch decide.
            ends = np.cumsum(high - low)
            total = np.concatenate([[0], np.cumsum(shared, dtype=np.int64)])
            longest = np.repeat(self.sizes[items] + self.most[items], high - low)
            until = np.minimum(np.arange(len(codes)) + longest, np.repeat(ends, high - low))
            most_shared = np.maximum.reduceat(total[until] - total[:-1], ends - (high - low))
            for c in np.flatnonzero(most_shared >= self.whole_grams[items]).tolist():
                row, item = int(rows[c]), int(items[c])
                best = found[row].get(self.ids[item], int(self.most[item]) + 1)
                if best > 0:
                    begin = max(int(source[low[c]]) - 3, int(offsets[row]))
                    passage = raw[begin : source[high[c] - 1] + 1].tobytes().decode("utf-8", "ignore")
                    edits = edit_distance_within(self.texts[item], _normal(passage))
                    if edits < best:
                        found[row][self.ids[item]] = edits


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add to each row of ``docs`` the benchmark items that its ``text`` repeats.

    ``benchmark`` has columns ``item_id`` and ``text``.  The new column
    ``leaks`` is an array of ``item_id`` and ``edits`` (characters to change,
    ignoring case, punctuation and spacing), empty for clean, empty and null
    texts.  All other columns of ``docs`` stay.  Items of fewer than ``LEAST_WORDS``
    words are found only word for word, ignoring the case of A-Z.  Null items and
    items of fewer than ``LEAST_EXACT_WORDS`` words are ignored.

    Items are searched for in blocks of fixed size, each in one pass over the
    documents, so a large benchmark takes more passes but no more memory.
    """
    leaks = "array<struct<item_id:bigint,edits:bigint>>"
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(leaks))
    schema = StructType(list(docs.schema.fields))
    wanted = benchmark.filter("item_id is not null and text is not null")
    rows = wanted.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    while block := [(item_id, text) for item_id, text in islice(rows, ITEMS_AT_ONCE)]:
        docs = docs.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(Items(block))), schema)
    return docs


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            at = batch.schema.get_field_index("leaks")
            before = batch.column(at)
            found = [
                (old or []) + [{"item_id": i, "edits": e} for i, e in sorted(new.items())]
                for old, new in zip(before.to_pylist(), items.matches(batch.column("text")), strict=True)
            ]
            columns = [*batch.columns[:at], pa.array(found, type=before.type), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return search


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of all ``documents`` with each item of ``benchmark`` that it repeats."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return find_leaks(docs, benchmark).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
