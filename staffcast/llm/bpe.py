"""Byte-level BPE encoding and decoding as streaming transducers.

BPE merges pairs of tokens in a fixed order of priority.  Whether two tokens
merge depends on what follows, but only so far: a merge can be pre-empted by one
of higher priority to its right, that one by one of still higher priority, and
so on, and such chains end.  ``Merges.lookahead`` is the length in bytes of the
longest possible chain.  A token with at least that many known bytes behind it
is final, so the encoder emits it and forgets it.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType

from staffcast.llm.words import mix, random_words

VOCABULARY_FILE = "byte_bpe_50k.json"

# Texts are encoded together up to this many characters, and a longer one in such parts.
BLOCK_CHARS = 1 << 20
# A piece is final once this many characters behind it are known ("'ll" needs two).
PIECE_LOOKAHEAD = 2
# Encoded pieces that each encoder remembers; the memory is emptied when full.
REMEMBERED_PIECES = 1 << 19

# Kinds of characters. Lone surrogates never occur in UTF-8 text, so they mark
# ends of texts and special tokens.
_SIGN, _LETTER, _NUMBER, _SPACE, _MARK = range(5)
_END, _FIRST_SPECIAL = 0xD800, 0xD801
# What an apostrophe at the start of a piece takes with it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_NO_MERGE = (1 << 62, -1)
_NEVER = np.iinfo(np.int64).max
# Pieces up to this many characters are merged together, longer ones as a stream.
SHORT_PIECE = 48


def _byte_signs() -> dict[str, int]:
    """The printable sign by which vocabulary files write each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merges:
    """A byte-level BPE vocabulary: tokens, merges by priority and lookahead."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the content of a tokenizer's JSON file."""
        content = json.loads(vocabulary)
        signs, ids = _byte_signs(), content["model"]["vocab"]
        size = max([*ids.values(), *(t["id"] for t in content["added_tokens"])]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = bytes(signs[c] for c in token)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode("utf-8")
        self.of_byte = [0] * 256
        for sign, byte in signs.items():
            self.of_byte[byte] = ids[sign]
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for priority, (left, right) in enumerate(content["model"]["merges"]):
            self.pairs.setdefault((ids[left], ids[right]), (priority, ids[left + right]))
        self.lookahead = self._longest_chain()
        table = sorted((left << 32 | right, priority << 32 | to) for (left, right), (priority, to) in self.pairs.items())
        self._pair_keys, self._pair_merges = np.array(table, dtype=np.int64).T.copy()
        self._of_byte = np.array(self.of_byte, dtype=np.int64)

    def _longest_chain(self) -> int:
        """Bytes behind a token that can still decide about it.

        ``beyond[t]`` is how far behind token ``t`` the text decides whether
        ``t`` forms.  A merge is pre-empted if its right token merges with what
        follows first, so it looks past the furthest earlier merge of that token.
        """
        beyond = [0] * len(self.token_bytes)
        furthest = [0] * len(self.token_bytes)
        for (left, right), (_, merged) in self.pairs.items():
            size = len(self.token_bytes[right])
            reach = max(beyond[right], beyond[left] - size, furthest[right])
            beyond[merged] = max(beyond[merged], reach)
            furthest[left] = max(furthest[left], size + reach)
        return max(furthest)

    def merge(self, data: bytes) -> list[int]:
        """The tokens of ``data``, merging the pair of highest priority first."""
        tokens = [self.of_byte[b] for b in data]
        priority = self.pairs.get
        waiting = [priority(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while waiting:
            best = min(waiting)
            if best is _NO_MERGE:
                break
            at = waiting.index(best)
            tokens[at : at + 2] = [best[1]]
            del waiting[at]
            if at:
                waiting[at - 1] = priority((tokens[at - 1], tokens[at]), _NO_MERGE)
            if at < len(waiting):
                waiting[at] = priority((tokens[at], tokens[at + 1]), _NO_MERGE)
        return tokens

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Priority and merged token of each pair in one integer; the largest if it never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where(self._pair_keys[at] == keys, self._pair_merges[at], _NEVER)

    def merge_all(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of many pieces, and how many each has.

        ``data`` holds the bytes of all pieces, ``sizes`` their lengths, none
        zero.  Each round does the next merge of every piece that has one.
        """
        tokens = self._of_byte[data]
        piece = np.repeat(np.arange(len(sizes)), sizes)
        merges = np.full(len(tokens), _NEVER)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        merges[inner] = self._find(tokens[inner], tokens[inner + 1])
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            counts = np.diff(starts, append=len(tokens))
            best = np.minimum.reduceat(merges, starts)
            live = np.repeat(best != _NEVER, counts)
            done.append((piece[~live], tokens[~live]))
            hits = np.flatnonzero(live & (merges == np.repeat(best, counts)))
            # The same pair can occur again in a piece: the leftmost goes first.
            hits = hits[np.diff(piece[hits], prepend=-1) != 0]
            tokens[hits] = merges[hits] & 0xFFFFFFFF
            live[hits + 1] = False
            moved = (np.cumsum(live) - 1)[hits]
            tokens, piece, merges = tokens[live], piece[live], merges[live]
            for left in (moved, moved[moved > 0] - 1):
                inside = left[left + 1 < len(tokens)]
                inside = inside[piece[inside] == piece[inside + 1]]
                merges[left] = _NEVER
                merges[inside] = self._find(tokens[inside], tokens[inside + 1])
        pieces, tokens = (np.concatenate(x) for x in zip(*done, strict=True))
        return tokens[np.argsort(pieces, kind="stable")], np.bincount(pieces, minlength=len(sizes))

    def stream(self, data: bytes) -> Iterator[int]:
        """The tokens of a piece of any length, seen through a sliding window."""
        start, window = 0, 4 * self.lookahead + 256
        while len(data) - start > window:
            final = start + window - self.lookahead
            for token in self.merge(data[start : start + window]):
                if start + len(self.token_bytes[token]) > final:
                    break
                yield token
                start += len(self.token_bytes[token])
        yield from self.merge(data[start:])


def _kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    kinds = np.full(0x110000, _SIGN, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = _MARK
    return kinds


class Encoder:
    """Text to token ids.

    Text is first cut into pieces that never merge with each other: words,
    numbers and runs of other signs, each with one leading space, contractions,
    and white space.  All pieces of a block are found at once, and each
    distinct one is merged once.
    """

    def __init__(self, merges: Merges):
        self._merges = merges
        self._kinds = _kinds()
        self._values = mix(np.arange(0x110000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self._places = random_words(256, seed=8) | np.uint64(1)
        self._specials = {text: chr(_FIRST_SPECIAL + i) for i, text in enumerate(merges.special)}
        self._special_ids = list(merges.special.values())
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._bounds = np.zeros(REMEMBERED_PIECES + 1, dtype=np.int64)

    def _learn(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Store the tokens of new pieces and return their numbers."""
        number = len(self._known)
        start = int(self._bounds[number])
        end = start + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(end, len(self._ids)), dtype=np.uint32)])
        self._ids[start:end] = ids
        self._bounds[number + 1 : number + 1 + len(counts)] = start + np.cumsum(counts)
        return np.arange(number, number + len(counts))

    def _piece_starts(self, codes: np.ndarray) -> np.ndarray:
        """Where pieces start in an array of characters that ends with a mark."""
        kinds = self._kinds[codes]
        fresh = np.ones(len(codes), dtype=bool)
        fresh[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _MARK)
        space = kinds == _SPACE
        # The last white space before other text is a piece of its own, and a plain
        # space is the start of what follows.
        last = np.flatnonzero(space[:-1] & (kinds[1:] != _SPACE) & (kinds[1:] != _MARK))
        fresh[last] = True
        fresh[last[codes[last] == 0x20] + 1] = False
        quotes = np.flatnonzero((codes[:-1] == 0x27) & fresh[:-1] & (kinds[1:] == _LETTER))
        for ending in CONTRACTIONS:
            found = quotes[quotes + len(ending) < len(codes)]
            for i, letter in enumerate(ending, 1):
                found = found[codes[found + i] == ord(letter)]
            fresh[found + 1] = False
            after = found + 1 + len(ending)
            fresh[after[kinds[after] == _LETTER]] = True
        return np.flatnonzero(fresh)

    def _encode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece starts, token ids, and the end of each piece's tokens."""
        starts = self._piece_starts(codes)
        sizes = np.diff(starts, append=len(codes))
        place = np.arange(len(codes)) - np.repeat(starts, sizes)
        values = self._values[codes] * self._places[place & 255]
        if len(codes) and int(place.max()) > 255:
            values = mix(values + (place >> 8).astype(np.uint64))
        hashes = np.add.reduceat(values, starts)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) + len(distinct) > REMEMBERED_PIECES:
            self._forget()
        numbers = np.array([self._known.get(key, -1) for key in distinct.tolist()], dtype=np.int64)
        for short in (True, False):
            new = np.flatnonzero((numbers < 0) & ((sizes[example] <= SHORT_PIECE) | (not short)))
            if len(new):
                at, length = starts[example[new]], sizes[example[new]]
                tokens, counts = self._short(codes, at, length) if short else self._long(codes, at, length)
                numbers[new] = self._learn(tokens, counts)
                self._known.update(zip(distinct[new].tolist(), numbers[new].tolist(), strict=True))
        numbers = numbers[which]
        first = self._bounds[numbers]
        counts = self._bounds[numbers + 1] - first
        ends = np.cumsum(counts)
        at = np.arange(int(ends[-1])) + np.repeat(first - (ends - counts), counts)
        return starts, self._ids[at], ends

    def _short(self, codes: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of short pieces or marks, and how many each has."""
        first = np.cumsum(sizes) - sizes
        letters = codes[np.arange(int(sizes.sum())) + np.repeat(at - first, sizes)]
        marks = self._kinds[letters[first]] == _MARK
        letters[first[marks]] = 0x3F
        data = np.frombuffer(letters.tobytes().decode("utf-32-le").encode("utf-8"), dtype=np.uint8)
        width = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        tokens, counts = self._merges.merge_all(data, np.add.reduceat(width, first))
        if marks.any():
            ends = np.cumsum(counts)
            special = codes[at[marks]].astype(np.int64) - _FIRST_SPECIAL
            tokens[ends[marks] - 1] = np.array([*self._special_ids, -1])[special]
            counts[marks] = special >= 0
            tokens = tokens[tokens >= 0]
        return tokens, counts

    def _long(self, codes: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of long pieces, and how many each has."""
        found = []
        for start, size in zip(at, sizes, strict=True):
            data = codes[start : start + size].tobytes().decode("utf-32-le").encode("utf-8")
            found.append(np.fromiter(self._merges.stream(data), dtype=np.uint32))
        return np.concatenate(found), np.array([len(x) for x in found])

    def _codes(self, text: str) -> np.ndarray:
        for special, mark in self._specials.items():
            text = text.replace(special, mark)
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
        """For each text, its token ids in one or more arrays of bounded size."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if waiting and size + len(text) > BLOCK_CHARS:
                yield from self._together(waiting)
                waiting, size = [], 0
            if len(text) > BLOCK_CHARS:
                yield self.encode(text)
            else:
                waiting.append(text)
                size += len(text)
        yield from self._together(waiting)

    def _together(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        if texts:
            codes = self._codes(chr(_END).join([*texts, ""]))
            starts, ids, ends = self._encode(codes)
            of_text = ends[codes[starts] == _END]
            for i, end in enumerate(of_text):
                yield [ids[of_text[i - 1] if i else 0 : end]]

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The token ids of one text of any length, part by part."""
        codes, at, size = self._codes(text), 0, BLOCK_CHARS
        end = np.array([_END], dtype="<u4")
        while at < len(codes):
            part = codes[at : at + size]
            starts, ids, ends = self._encode(np.concatenate([part, end]))
            if at + size >= len(codes):
                yield ids
                return
            final = int(np.searchsorted(starts, len(part) - PIECE_LOOKAHEAD, side="right")) - 1
            if final == 0:  # one piece fills the part: look at more of it
                size *= 2
                continue
            yield ids[: ends[final - 1]]
            at, size = at + int(starts[final]), BLOCK_CHARS


class Decoder:
    """Token ids to text, part by part.

    A character may be spread over tokens and parts, so the decoder keeps the
    bytes of an unfinished one until it is complete.  Bytes that form no
    character become U+FFFD.
    """

    def __init__(self, merges: Merges):
        self._bytes = np.frombuffer(b"".join(merges.token_bytes), dtype=np.uint8)
        self._sizes = np.array([len(t) for t in merges.token_bytes])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def decode(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            sizes = self._sizes[ids]
            ends = np.cumsum(sizes)
            at = np.arange(int(sizes.sum())) + np.repeat(self._starts[ids] - (ends - sizes), sizes)
            yield state.decode(self._bytes[at].tobytes())
        yield state.decode(b"", final=True)


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer's JSON file; by default that in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class _Shared:
    """A broadcast together with an id that survives pickling."""

    def __init__(self, spark: SparkSession, vocabulary: str):
        self._broadcast = spark.sparkContext.broadcast(vocabulary)
        self.id = hash(vocabulary)

    @property
    def value(self) -> str:
        return self._broadcast.value


_loaded: dict[int, tuple[Encoder, Decoder]] = {}


def _tools(shared: _Shared) -> tuple[Encoder, Decoder]:
    """The vocabulary of a broadcast, parsed once in each Python worker."""
    if shared.id not in _loaded:
        _loaded.clear()
        merges = Merges(shared.value)
        _loaded[shared.id] = Encoder(merges), Decoder(merges)
    return _loaded[shared.id]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add the token ids of each ``text`` as column ``token_ids``.

    Keeps all columns of ``docs`` but a former ``token_ids``.  A null or empty
    text has no tokens.  Strings of special tokens in a text become those tokens.
    """
    shared = _Shared(docs.sparkSession, vocabulary)
    kept = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _tools(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = (text.as_py() for text in part.column("text"))
                ids = [np.concatenate([*parts, np.zeros(0, dtype=np.uint32)]) for parts in map(list, encoder.encode_all(texts))]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, tokens], names=[*part.schema.names, "token_ids"])

    schema = StructType(list(kept.schema.fields)).add("token_ids", ArrayType(IntegerType()))
    return kept.mapInArrow(encode, schema)


def _seen(parts: Iterable[np.ndarray], digest: hashlib._Hash, sizes: list[int]) -> Iterator[np.ndarray]:
    """Pass ``parts`` on while adding them to a digest and noting their sizes."""
    for ids in parts:
        digest.update(ids.astype("<u4", copy=False).tobytes())
        sizes.append(len(ids))
        yield ids


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode each text and return digests of both results.

    Returns, for each row of ``docs`` (columns ``doc_id``, ``text``; others are
    ignored), ``doc_id``, ``n_tokens``, ``ids_sha256`` of the ids as
    little-endian unsigned 32-bit integers, and ``decoded_sha256`` of the
    decoded text in UTF-8.  A null text counts as an empty one.  Ids and text
    pass through in blocks, so no token list of a whole text is ever held.
    """
    shared = _Shared(docs.sparkSession, vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = _tools(shared)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for parts in encoder.encode_all(text.as_py() for text in batch.column("text")):
                ids, text = hashlib.sha256(), hashlib.sha256()
                for part in decoder.decode(_seen(parts, ids, sizes := [])):
                    text.update(part.encode("utf-8"))
                counts.append(sum(sizes))
                of_ids.append(ids.hexdigest())
                of_text.append(text.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, type=pa.int64()),
                    pa.array(of_ids, type=pa.string()),
                    pa.array(of_text, type=pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of all ``documents``."""
    return round_trip(spark.read.parquet(os.path.join(data_dir, "documents.parquet")), read_vocabulary())
