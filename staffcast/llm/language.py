"""Language identification from character n-grams.

A sparse multinomial logistic regression reads the TF-IDF weights of hashed
one- to three-character sequences.  Document frequencies come from all labelled
documents.  The weights are trained on a bounded sample of them by
follow-the-regularized-leader with an elastic-net penalty, and a temperature is
then fitted on sampled documents that training left out, so that a score of 0.9
means right in nine of ten cases.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
ORDERS = (1, 2, 3)
# Labelled documents read by training and calibration together, shared evenly between languages.
SAMPLE_DOCUMENTS = 4000
EPOCHS = 3
# Follow-the-regularized-leader: learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.01, 0.01
# Feature values of a document add up to this.
SCALE = 10.0
BLOCK_CHARS = 1 << 19
# One part of the documents in this many is held out of training.
FOLDS = 5

_STEPS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)
_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool))
    return _letters[0]


# Rows of the parts, where they start, all characters, and which may be the middle of an n-gram.
_Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _blocks(texts: list[str | None]) -> Iterator[_Block]:
    """The characters of the texts in lower case, in blocks of bounded size.

    All that is not a letter becomes a space, and a space ends each text.  Long
    texts are split; parts overlap so that no n-gram is lost or counted twice.
    """
    parts, size = [], 0
    for row, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for at in range(0, len(text) - 2, BLOCK_CHARS):
            part = text[at : at + BLOCK_CHARS + 2]
            parts.append((row, part))
            size += len(part)
            if size >= BLOCK_CHARS:
                yield _characters(parts)
                parts, size = [], 0
    if parts:
        yield _characters(parts)


def _characters(parts: list[tuple[int, str]]) -> _Block:
    codes = np.frombuffer("".join(p for _, p in parts).encode("utf-32-le"), dtype="<u4")
    letter = _is_letter()[codes]
    sizes = np.array([len(p) for _, p in parts])
    # The first and last character of a part belong to its neighbours.
    ends = np.cumsum(sizes)
    inner = np.ones(len(codes), dtype=bool)
    inner[ends - 1] = inner[ends - sizes] = False
    return np.array([r for r, _ in parts]), ends - sizes, np.where(letter, codes, 0x20).astype(np.uint32), letter & inner


def _grams(codes: np.ndarray, middle: np.ndarray) -> Iterator[np.ndarray]:
    """Feature of each letter, with its left neighbour, and with both; 0 elsewhere."""
    one = codes * _STEPS[0]
    two, three = one.copy(), one.copy()
    two[1:] += (codes[:-1] + np.uint32(1)) * _STEPS[1]
    three[1:] += (codes[:-1] + np.uint32(2)) * _STEPS[1]
    three[:-1] += (codes[1:] + np.uint32(3)) * _STEPS[2]
    for values in (one, two, three):
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        values >>= np.uint32(32 - FEATURE_BITS)
        yield np.where(middle, np.maximum(values, 1), 0)


def _counts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Counts of each feature in each text."""
    waiting: dict[int, np.ndarray] = {}
    for rows, starts, codes, middle in _blocks(texts):
        grams = list(_grams(codes, middle))
        for row, start, end in zip(rows, starts, [*starts[1:], len(codes)], strict=True):
            for done in [r for r in waiting if r < row]:
                yield waiting.pop(done)
            found = sum(np.bincount(g[start:end], minlength=FEATURES) for g in grams)
            waiting[row] = waiting.get(row, 0) + found
    yield from waiting.values()


@dataclass
class LanguageModel:
    """Languages, and for each feature a weight per language, times its IDF."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each language for each text; all 0 without letters."""
        table = np.column_stack([self.weights * self.idf[:, None], self.idf]).astype(np.float32)
        sums = np.zeros((len(texts), table.shape[1]))
        for rows, starts, codes, middle in _blocks(texts):
            for grams in _grams(codes, middle):
                np.add.at(sums, rows, np.add.reduceat(table[grams], starts, axis=0, dtype=np.float64))
        total = sums[:, -1:]
        return np.where(total > 0, softmax(SCALE * sums[:, :-1] / np.maximum(total, 1e-12)), 0.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    values = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return values / values.sum(axis=-1, keepdims=True)


def _document_frequency(docs: DataFrame) -> np.ndarray:
    """In how many documents each feature occurs, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for counts in _counts(batch.column("text").to_pylist()):
                total += counts > 0
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["feature", "n"])

    found = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    frequency = np.zeros(FEATURES)
    for feature, n in found.collect():  # one row per feature, 65,536 at most
        frequency[feature] = n
    return frequency


def _sample(docs: DataFrame, sizes: dict[str, int]) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, features and counts of about ``SAMPLE_DOCUMENTS`` documents."""
    share = SAMPLE_DOCUMENTS // len(sizes)
    draw = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rate = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, share / n))))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for counts in _counts(batch.column("text").to_pylist()):
                used = np.flatnonzero(counts)
                rows.append((used.astype("<u2").tobytes(), counts[used].astype("<u4").tobytes()))
            used, counts = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(used, pa.binary()), pa.array(counts, pa.binary())],
                names=["lang", "used", "counts"],
            )

    chosen = docs.filter(draw < rate[F.col("lang")]).select("lang", "text")
    rows = chosen.mapInArrow(sparse, "lang string, used binary, counts binary").collect()
    # Partitions arrive in no fixed order; sorting makes training repeatable.
    rows.sort(key=lambda r: (bytes(r.used), bytes(r.counts), r.lang))
    order = np.random.default_rng(0).permutation(len(rows))
    return [(rows[i].lang, np.frombuffer(rows[i].used, "<u2"), np.frombuffer(rows[i].counts, "<u4")) for i in order]


def _leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The weights that the regularized leader has for sums ``z`` and ``n``."""
    shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0.0)
    return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)


def train(docs: DataFrame) -> LanguageModel:
    """Fit a model to the rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows without text or language are ignored.  Without any other row the model
    knows no language.
    """
    docs = docs.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.ones(FEATURES))
    idf = np.log((1 + sum(sizes.values())) / (1 + _document_frequency(docs))) + 1
    idf[0] = 0.0  # stands for all that is no n-gram
    examples = []
    for lang, used, counts in _sample(docs, sizes):
        values = counts * idf[used]
        if values.sum() > 0:
            examples.append((languages.index(lang), used, SCALE * values / values.sum()))
    aside = len(examples) // 5
    z, n = np.zeros((FEATURES, len(languages))), np.zeros((FEATURES, len(languages)))
    for _ in range(EPOCHS):
        for target, used, values in examples[aside:]:
            weights = _leader(z[used], n[used])
            error = softmax(values @ weights)
            error[target] -= 1.0
            gradient = values[:, None] * error
            grown = n[used] + gradient**2
            z[used] += gradient - (np.sqrt(grown) - np.sqrt(n[used])) / ALPHA * weights
            n[used] = grown
    weights = _leader(z, n)
    return LanguageModel(languages, weights / _temperature(weights, examples[:aside]), idf)


def _temperature(weights: np.ndarray, examples: list[tuple[int, np.ndarray, np.ndarray]]) -> float:
    """The divisor of all logits that makes held-back examples most likely."""
    if not examples:
        return 1.0
    logits = np.array([values @ weights[used] for _, used, values in examples])
    targets = np.array([target for target, _, _ in examples])
    rows = np.arange(len(targets))
    choices = np.geomspace(0.2, 20, 81)
    losses = [-np.log(softmax(logits / t)[rows, targets] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to all rows of ``docs``.

    Only ``text`` is read.  A null text or one without letters gets ``und`` and
    score 0.  Former columns of these names are replaced, all others kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            scores = np.column_stack([model.scores(batch.column("text").to_pylist()), np.full(batch.num_rows, 1e-9)])
            best = scores.argmax(axis=1)
            sure = np.where(best < len(model.languages), scores[np.arange(len(best)), best], 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(np.clip(sure, 0.0, 1.0))],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    schema = StructType(list(docs.schema.fields)).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(score, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is held out of training, as its id decides."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all ``documents``, learned from those that are not held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    model = train(docs.filter(~held_out()))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
    return predict(rows, model).select("doc_id", "held_out", "lang_pred", "score")
