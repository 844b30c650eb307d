"""Licence notices in documents, by an exact set-similarity join.

Every paragraph of a text is compared with templates of licence notices, across
its line breaks.  It meets a template when some window of its words, a few times
as long as the template, holds at least four fifths of the template's distinct
words.  Words are ordered by how often they occur in the whole corpus, rarest
first.  A window that meets a template of n words, of which it needs m, must hold
one of the n - m + 1 rarest, so only the surroundings of those are compared.  Two
more filters come first: a paragraph needs at least m words that templates know, and
where a word stands in the order of both sides limits how many more they can share.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.words import ALPHANUMERIC, find_words, hash_text, hash_words, text_blocks

CONTAINMENT = Fraction(4, 5)
# A window has so many times the words of the template, as notices name owners and files in between.
WINDOW = 3

# Phrases that count wherever their words follow each other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of common licence notices, and their labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This work is licensed under the GNU General Public License, version 2": "gpl-2",
    "Licensed under the GNU Lesser General Public License": "lgpl",
    "Licensed under CC BY 4.0": "cc-by-4.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, bytes, row offsets, word starts, word hashes and rows' first words of each block."""
    for first, raw, offsets in text_blocks(column):
        starts, ends = find_words(raw, offsets, ALPHANUMERIC)
        yield first, raw, offsets, starts, hash_words(raw, starts, ends), np.searchsorted(starts, offsets)


def word_counts(docs: DataFrame, words: list[int]) -> dict[int, int]:
    """How often each of some hashed words occurs in all of ``text``."""
    wanted = np.array(sorted(words), dtype=np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for *_, hashes, _ in _words(batch.column("text")):
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(wanted))), pa.array(total)], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(wanted[row.word]): row.n for row in found.collect()}


class _Templates:
    """Templates as word sets, with an index of their rarest words."""

    def __init__(self, templates: dict[str, str], counts: dict[int, int]):
        self.labels, self.sets, self.needs, self.windows = [], [], [], []
        self.entries: dict[int, list[tuple[int, int]]] = {}  # word: templates, and its place in their order
        for number, (text, label) in enumerate(templates.items()):
            hashes = hash_text(text)
            words = sorted(set(hashes), key=lambda w: (counts.get(w, 0), w))
            need = math.ceil(CONTAINMENT * len(words))
            self.labels.append(label)
            self.sets.append(frozenset(words))
            self.needs.append(need)
            self.windows.append(WINDOW * len(hashes))
            for place, word in enumerate(words[: len(words) - need + 1]):
                self.entries.setdefault(word, []).append((number, place))
        self.prefix_words = np.array(sorted(self.entries), dtype=np.uint64)
        rarest_first = sorted(frozenset().union(*self.sets), key=lambda w: (counts.get(w, 0), w))
        self.ranks = {word: rank for rank, word in enumerate(rarest_first)}
        self.vocabulary = np.array(sorted(self.ranks), dtype=np.uint64)

    def _known_ranks(self, words: np.ndarray) -> list[int]:
        """The ranks of the distinct template words among ``words``, rarest first."""
        return sorted(self.ranks[word] for word in np.intersect1d(words, self.vocabulary).tolist())

    def _candidates(self, word: int, known: list[int]) -> Iterator[int]:
        """Templates that a paragraph with the ``known`` ranks can meet, ``word`` being shared."""
        at = bisect_left(known, self.ranks[word])
        for number, place in self.entries[word]:
            after = min(len(self.sets[number]) - place, len(known) - at)  # with the word itself
            if len(known) >= self.needs[number] <= min(place, at) + after:
                yield number

    def matches(self, words: np.ndarray, hits: list[int]) -> dict[str, float]:
        """Label and containment of each template that a paragraph meets.

        ``hits`` are the places of words of the index.  Notices resemble each
        other, so a template does not count where better ones cover most of the
        words that it shares with the text.
        """
        met = set()
        known = self._known_ranks(words)
        for hit in hits:
            for number in self._candidates(int(words[hit]), known):
                found = self._best_window(words, hit, number)
                if found:
                    met.add((len(found) / len(self.sets[number]), len(found), self.labels[number], found))
        labels: dict[str, float] = {}
        covered: dict[int, tuple[float, int]] = {}
        for containment, shared, label, places in sorted(met, reverse=True):
            better = sum(covered.get(place, (0, 0)) > (containment, shared) for place in places)
            if 2 * better <= shared:
                labels[label] = max(containment, labels.get(label, 0.0))
                for place in places:
                    covered.setdefault(place, (containment, shared))
        return labels

    def _best_window(self, words: np.ndarray, hit: int, number: int) -> tuple[int, ...]:
        """Places of the template's words in the best window around ``hit``, or none if they are too few."""
        wanted, size = self.sets[number], self.windows[number]
        begin = max(hit - size + 1, 0)
        near = words[begin : hit + size].tolist()
        if len(wanted.intersection(near)) < self.needs[number]:
            return ()
        best: tuple[int, ...] = ()
        last: dict[int, int] = {}
        for place, word in enumerate(near, begin):
            if word in wanted:
                last[word] = place
                if place >= hit:
                    inside = tuple(sorted(p for p in last.values() if p > place - size))
                    if (len(inside), inside[0] - place) > (len(best), best[0] - best[-1] if best else 0):
                        best = inside
        return best if len(best) >= self.needs[number] else ()


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Find licence notices in ``docs`` (``doc_id``, ``text``; others are ignored).

    Returns one row per row: ``doc_id``; ``n_words``; ``n_base``, the places
    where a phrase of ``PHRASES`` stands; ``first_word`` and ``last_word``,
    where the first and last of them start, counting words from 0;
    ``base_labels`` of the phrases; ``labels`` with those of all templates that
    the text meets, too;
    and ``score``, 1 for a phrase and else the best containment of a template
    met, or 0.  A null, empty or wordless text has no labels and score 0.
    """
    templates = TEMPLATES if templates is None else templates
    vocabulary = {word for text in templates for word in hash_text(text)}
    known = _Templates(templates, word_counts(docs, list(vocabulary)) if vocabulary else {})
    phrases = [(np.array(hash_text(text), dtype=np.uint64), label) for text, label in PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in _words(batch.column("text")):
                rows += _scan_block(block, known, phrases)
            columns = list(zip(*rows, strict=True)) or [()] * len(_COLUMNS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, type=t) for c, t in zip(columns, _COLUMNS.values(), strict=True))],
                names=["doc_id", *_COLUMNS],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


_COLUMNS = {
    "n_words": pa.int64(),
    "n_base": pa.int64(),
    "first_word": pa.int64(),
    "last_word": pa.int64(),
    "base_labels": pa.string(),
    "labels": pa.string(),
    "score": pa.float64(),
}


def _scan_block(block, known: _Templates, phrases: list[tuple[np.ndarray, str]]) -> Iterator[tuple]:
    _, raw, offsets, starts, hashes, first = block
    places: dict[int, list[tuple[int, str]]] = {}
    for phrase, label in phrases:
        at = np.flatnonzero(hashes[: len(hashes) - len(phrase) + 1] == phrase[0])
        for i, word in enumerate(phrase[1:], 1):
            at = at[hashes[at + i] == word]
        rows = np.searchsorted(first, at, side="right") - 1
        for word, row in zip(at.tolist(), rows.tolist(), strict=True):
            if word + len(phrase) <= first[row + 1]:
                places.setdefault(row, []).append((word - int(first[row]), label))
    met: dict[int, dict[str, float]] = {}
    if len(known.prefix_words) and len(hashes):
        near = np.minimum(np.searchsorted(known.prefix_words, hashes), len(known.prefix_words) - 1)
        hits = np.flatnonzero(known.prefix_words[near] == hashes)
        breaks = np.union1d(np.flatnonzero(raw == 0x0A), offsets)
        line_words = np.searchsorted(starts, breaks)
        # Lines without words part paragraphs.
        parts = np.union1d(line_words[1:][np.diff(line_words) == 0], first)
        owners, begins = np.unique(np.searchsorted(parts, hits, side="right") - 1, return_index=True)
        for part, group in zip(owners.tolist(), np.split(hits, begins[1:]), strict=False):
            begin, end = int(parts[part]), int(parts[part + 1])
            labels = met.setdefault(int(np.searchsorted(first, begin, side="right")) - 1, {})
            for label, containment in known.matches(hashes[begin:end], (group - begin).tolist()).items():
                labels[label] = max(containment, labels.get(label, 0.0))
    for row, n_words in enumerate(np.diff(first).tolist()):
        found, more = places.get(row, []), met.get(row, {})
        base = {label for _, label in found}
        yield (
            n_words,
            len(found),
            min((word for word, _ in found), default=None),
            max((word for word, _ in found), default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | more.keys())),
            1.0 if found else max(more.values(), default=0.0),
        )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return scan_licenses(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
