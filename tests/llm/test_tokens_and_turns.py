"""Token files, alignment of tokenizers, and repair of conversations."""

import hashlib
import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffcast.llm import alignment, conversations, token_files
from staffcast.llm.bpe import read_vocabulary
from staffcast.llm.wavelet import WaveletMatrix

# Made up for the test: copies, odd white space, special tokens as text, several scripts, long words.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "", None, " ", "  two  spaces \n\n  and\tlines \r\n end ",
    "<|endoftext|> and <s> or <0x41>", "naïve café 東京都に行きます 🙂🙂", "a▁b", "x" * 3000, "don't we'll they've",
    "word " * 500, "\x00\x1f nul", "ab cd   ef", "hahahahaha" * 40 + " " + "=-" * 300,
]
SCHEMA = "doc_id long, text string, start string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept out", 1) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("size, top", [(1, 1), (0, 5), (511, 2), (5000, 50257), (4096, 300)])
def test_wavelet_matrix_answers_like_the_plain_sequence(size, top):
    ids = np.random.default_rng(size).zipf(1.3, size) % top
    matrix = WaveletMatrix.build(ids)
    assert matrix.ids().tolist() == ids.tolist()
    assert matrix.access(np.arange(size)).tolist() == ids.tolist()
    for token in {*ids[:20].tolist(), 0, 1, top, 70_000}:
        assert matrix.places(token).tolist() == np.flatnonzero(ids == token).tolist()
        for end in (0, size // 2, size):
            assert matrix.count(token, end) == (ids[:end] == token).sum()


@pytest.mark.parametrize("shard_tokens", [40, 1 << 22])
def test_token_files_give_back_what_was_written(spark, docs, tokenizer, tmp_path, shard_tokens):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, read_vocabulary(), path, shard_tokens=shard_tokens)
    want, start, places = [], 0, []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
        places += [(i, at) for at, token in enumerate(ids) if token == 262]
    assert [tuple(r) for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect()] == want
    found = token_files.find_token(spark, path, 262).collect()
    assert sorted(map(tuple, found)) == places and places
    counts = {r.token_id: r.n for r in token_files.count_tokens(spark, path, [0, 262, 50_000]).collect()}
    assert counts == {0: len(TEXTS), 262: len(places), 50_000: 0}


def test_token_files_of_odd_rows(spark, tmp_path):
    rows = spark.createDataFrame([(None, "b"), (7, "b"), (7, "a"), (7, "a"), (None, None)], "doc_id long, text string")
    for name, part, n in (("some", rows, 5), ("none", rows.limit(0), 0)):
        path = str(tmp_path / name)
        token_files.write_token_files(part, read_vocabulary(), path)
        found = token_files.read_token_files(spark, path).orderBy("start").collect()
        assert [r.start for r in found] == [0, 1, 3, 5, 7][:n]
        assert [r.doc_id for r in found] == [None, None, 7, 7, 7][:n]


def _aligned_plainly(tokenizer, pieces) -> list[tuple]:
    """Alignment by comparing all ends, one token pair at a time."""
    tokenizer.encode_special_tokens = True
    signs = {c: b for b, c in zip(range(256), _byte_signs(), strict=True)}
    found = []
    for text in TEXTS:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(signs[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
        b = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        whole = [b" " + (text or "").encode()] * 2
        if not text or [b"".join(t for _, t in x) for x in (a, b)] != whole:
            found.append(([], 0, 0))
            continue
        groups = [([], [])]
        ends_a, ends_b = (list(itertools.accumulate(len(t) for _, t in x)) for x in (a, b))
        for end in range(1, len(whole[0]) + 1):
            groups[-1][0].extend(i for (i, _), e in zip(a, ends_a, strict=True) if e == end)
            groups[-1][1].extend(i for (i, _), e in zip(b, ends_b, strict=True) if e == end)
            if end in ends_a and end in ends_b:
                groups.append(([], []))
        found.append((groups[:-1], len(a), len(b)))
    tokenizer.encode_special_tokens = False
    return found


def _byte_signs() -> list[str]:
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + rest.index(b)) for b in range(256)]


def test_alignment_equals_a_plain_one(spark, docs, tokenizer):
    pieces = sentencepiece.SentencePieceProcessor(model_proto=alignment.read_pieces())
    plain = _aligned_plainly(tokenizer, pieces)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups, _, _ in plain]
    count = Counter(pair for of_text in links for pair in set(of_text))
    highest: dict[int, int] = {}
    for (x, _), n in count.items():
        highest[x] = max(n, highest.get(x, 0))
    want = []
    for i, ((groups, n_a, n_b), of_text) in enumerate(zip(plain, links, strict=True)):
        name = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(count[pair] == highest[pair[0]] for pair in of_text)
        digest = hashlib.sha256(name.encode()).hexdigest() if groups else ""
        want.append((i, n_a, n_b, len(groups), len(of_text), best, sum(count[pair] for pair in of_text), digest))
    got = alignment.align_tokenizers(docs, read_vocabulary(), alignment.read_pieces())
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == want
    assert sum(w[1] > 0 for w in want) == len(TEXTS) - 3  # null, empty, and the sign that pieces use for spaces
    assert alignment.align_tokenizers(docs.limit(0), read_vocabulary(), alignment.read_pieces()).count() == 0


def test_parts_are_remembered_within_bounds(tokenizer, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_PARTS", 3)
    aligner = alignment.Aligner(alignment.ByteTokenizer(read_vocabulary()), alignment.PieceTokenizer(alignment.read_pieces()))
    texts = ["one two three four five", "one two", "six"]
    first = [aligner.align_all([t])[:2] for t in texts]
    again = aligner.align_all(texts)
    assert [s.tolist() for s, _ in first] == [[row] for row in again[0].tolist()]
    assert [d for _, d in first] == [[d] for d in again[1]]


ROLES = ["user", "assistant", "system", "tool", None]


def _repairs(kinds: list[tuple[str, str]]) -> list[tuple[int, str]]:
    """All repairs with at most three inserted messages, by trying every one."""
    found = []
    for inserted in range(4):
        for edits in set(itertools.permutations("I" * inserted + "x" * len(kinds))):
            choices = ["I" if e == "I" else "KRD" for e in edits]
            for audit in itertools.product(*choices):
                roles, cost, rest = [], 0, iter(kinds)
                for edit in audit:
                    role, fault = ("?", "") if edit == "I" else next(rest)
                    cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit]
                    if edit != "D":
                        roles.append(role if edit == "K" else "?")
                        cost += 1000 if fault in ("blank", "duplicate") else 3 if fault == "truncated" else 0
                body = roles[1:] if roles[:1] == ["s"] else roles
                fits = all(r in ("?", "ua"[i % 2]) for i, r in enumerate(body))
                if fits and len(body) % 2 == 0 and (body or not roles):
                    found.append((cost, "".join(audit)))
    return found


def test_repairs_are_the_cheapest_of_all():
    rng = np.random.default_rng(1)
    for _ in range(60):
        kinds = [
            (str(rng.choice(["u", "a", "s", "t"])), str(rng.choice(["", "", "", "truncated", "blank", "duplicate"])))
            for _ in range(rng.integers(1, 5))
        ]
        [(_, _, cost, audit)] = conversations.lightest_repairs(((0, 0, ""),), tuple(kinds), True)
        assert (cost, audit) == min(_repairs(kinds))


def test_windows_do_not_change_a_repair(monkeypatch):
    rng = np.random.default_rng(2)
    rows = [
        conversations.Message(i // 2, str(rng.choice(["user", "assistant", "system"])), f"{i}{rng.choice(['.', '.', ''])}", False)
        for i in range(300)
    ]
    found = []
    for window in (3, 1000):
        monkeypatch.setattr(conversations, "WINDOW", window)
        conversation = conversations.Conversation()
        found.append((list(conversation.repair(iter(rows))), conversation.cost, conversation.gaps, conversation.illegal))
    assert found[0] == found[1]


def test_faults_and_repaired_messages(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "What is it?"), (2, 1, "assistant", " \n"), (2, 4, "user", "What is it?"), (2, 5, "assistant", "A test."),
        (3, 0, "assistant", "I am first"), (3, 0, "assistant", "I am first"),
        (4, None, "user", "When?"), (4, 3, "user", "When?"), (4, None, None, None),
        (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
    ]
    messages = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, first int")
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:8] for r in conversations.inspect_conversations(messages, every).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 0, 8, "KDDK"),
        3: (0, 0, 1, 1, 1, 8, "DD"),
        4: (0, 1, 1, 0, 2, 11, "DKDI"),
        5: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = conversations.repair_conversations(messages)
    lines = [f"{r.role}:{r.text}" for r in repaired.filter("conv_id = 2").orderBy("place").collect()]
    assert lines == ["user:What is it?", "assistant:A test."]
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.inspect_conversations(messages, every).collect()}
    assert digests[2] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert digests[5] == digests[3] == hashlib.sha256(b"").hexdigest()
    empty = conversations.inspect_conversations(messages.limit(0), every.limit(0))
    assert empty.count() == 0 and conversations.repair_conversations(messages.limit(0)).count() == 0
