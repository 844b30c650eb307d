"""Operators on documents, each against a plain version on small rows made up for the test."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffcast.llm import bpe, decontamination, language, licenses, minhash, personal_data, repeats, sharding
from staffcast.llm.components import connected_components
from staffcast.session import Stages

WORDS = "amber basin cedar delta ember fjord grove heron inlet jetty knoll ledge marsh north ocean".split()
SCHEMA = "doc_id long, text string, k1 string, node int"  # with columns whose names the operators use inside


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    long = prose(rng, 120)
    near = long.split()
    near[60] = "changed"
    return [
        (None, prose(rng, 30)), (1, None), (2, ""), (3, " \n\t"), (4, long), (5, long), (5, long), (6, " ".join(near)),
        (7, long.upper()), (8, "two words"), (9, "Two  words"), (10, prose(rng, 3000)), (11, "x" * 5000), (12, "é🙂 ß"),
        (13, prose(rng, 40) + " " + long[:400]),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 0) for i, t in texts], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = Counter()
    for i, (doc_id, _) in enumerate(texts):
        ids = [d for (d, _), g in zip(texts, group, strict=True) if g == group[i] and d is not None]
        least = min(ids, default=None)
        expected[(doc_id, len(sets[i]), least, doc_id == least)] += 1
    assert Counter(map(tuple, minhash.near_duplicate_groups(docs).collect())) == expected


def test_near_duplicates_of_a_graded_group(spark):
    """Copies at all distances, so that links lead through the group in chains."""
    rng = random.Random(5)
    base = prose(rng, 150).split()
    rows = []
    for i in range(120):
        words = list(base)
        for _ in range(rng.randrange(14)):
            words[rng.randrange(150)] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    sets = [shingles(t) for _, t in rows]
    reach = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                reach = [min(reach[i], reach[j]) if r in (reach[i], reach[j]) else r for r in reach]
    found = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(reach))


def test_slot_counts_reach_the_driver_in_little_memory(spark):
    sets = spark.range(1 << 10).selectExpr("sequence(id * 1024, id * 1024 + 1023) as shingles")
    tracemalloc.start()
    counts = minhash._slot_counts(sets)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (counts == 1).all() and len(counts) == minhash.SLOTS
    assert peak < 100_000_000


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    frame = spark.createDataFrame(edges, "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, Stages(spark, "test")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100}


def removed_by_brute_force(texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k : k + 200] for _, b in data for k in range(len(b) - 199))
    expected = Counter()
    for doc_id, b in data:
        covered = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                covered[k : k + 200] = b"\1" * 200
        kept = bytes(x for x, c in zip(b, covered, strict=True) if not c)
        runs = len(re.findall(b"\1+", covered))
        expected[(doc_id, len(b), sum(covered), runs, hashlib.sha256(kept).hexdigest())] += 1
    return expected


def test_repeats_equal_brute_force(docs, texts):
    found = repeats.repeated_spans(docs).collect()
    assert Counter(tuple(r)[:5] for r in found) == removed_by_brute_force(texts)


def test_repeats_of_periodic_runs(spark):
    """Runs of a few bytes over and over, of all lengths around the limits, between other text."""
    rng = random.Random(11)
    units = ["a", "ab ", "Is onhe. ", "aaaaaaaaaaaaab", prose(rng, 8), prose(rng, 14)]
    rows = []
    for i in range(150):
        unit = rng.choice(units)
        turned = rng.randrange(len(unit))
        run = ((unit[turned:] + unit[:turned]) * 800)[: rng.choice([150, 199, 200, 201, 230, 320, 420, 800])]
        rows.append((i, prose(rng, rng.randrange(30)) + run + prose(rng, rng.randrange(30))))
    found = repeats.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r)[:5] for r in found) == removed_by_brute_force(rows)


def test_tokens_equal_the_tokenizers_library(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    odd = ["I'll  go\n\n 'LL 'd", "<|endoftext|>a<|endoftext|>", " " * 900, "ab" * 3000, "中文🙂‍♀️  x", "a\r\n b"]
    encoder, decoder = bpe.Encoder(merges := bpe.Merges(bpe.read_vocabulary())), bpe.Decoder(merges)
    for text in odd + [t or "" for _, t in texts]:
        parts = list(encoder.encode(text))
        ids = np.concatenate([*parts, np.zeros(0, dtype=np.uint32)]).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert "".join(decoder.decode(parts)) == text
    for row in bpe.encode_documents(docs, bpe.read_vocabulary()).collect():
        assert row.token_ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
    assert bpe.round_trip(docs.limit(0), bpe.read_vocabulary()).count() == 0


def test_streaming_in_small_parts_changes_nothing(monkeypatch):
    merges = bpe.Merges(bpe.read_vocabulary())
    text = "".join(random.Random(1).choice("abc'sldt  \n\t12é.,-=") for _ in range(3000)) + "the" * 900
    whole = np.concatenate(list(bpe.Encoder(merges).encode(text))).tolist()
    for size in (5, 64, 1000):
        monkeypatch.setattr(bpe, "BLOCK_CHARS", size)
        assert np.concatenate(list(bpe.Encoder(merges).encode(text))).tolist() == whole


def test_personal_data_formats_and_context(spark):
    rows = [(i, f"badge 77-{1000 + i}-22 call +1 (555) 010-{1000 + i} now") for i in range(8)]
    odd = [
        (20, "a@b.com_x@y.org"), (21, "1.2.3.4.5.6.7.8 256.1.1.1"), (22, "4111 1111 1111 1111"), (23, None), (24, ""),
        (25, "9" * 9000), (26, "call +1 (555) 010-77"), (27, "é🙂 x@y.zz"),
    ]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(docs).collect()}
    assert found[20] == [("email", 0, 7), ("email", 7, 15)]
    assert found[21] == [("ip", 0, 7), ("ip", 8, 15)]
    assert found[22] == [("card", 0, 19)]
    assert found[23] == found[24] == found[25] == []
    assert found[27] == [("email", 3, 9)]
    assert [s[0] for s in found[0]] == ["phone"]
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert clean[20] == "<EMAIL><EMAIL>" and clean[23] is None and clean[27] == "é🙂 <EMAIL>"


def test_identifiers_in_the_places_of_known_ones_are_found(spark):
    # All numbers are made up for the test.
    rows = [f"please call +1 (555) 010-{1000 + i} now" for i in range(30)]
    unseen = ["555-010-7777", "(555) 010 8888", "AB1234567", "12/345.678"]
    rows += [f"please call {token} now" for token in unseen]
    # Identifiers known from one place open another one.
    shared = [f"K{i}-20{i}31" for i in range(6)]
    rows += [f"so call {token} now" for token in shared] + [f"her badge {token} expired" for token in shared]
    rows += ["her badge 99-1234 expired", "on page 10045 of", "x" * 9000 + " " + "a-" * 9000]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    added = {r.doc_id: [s.match for s in r.added] for r in personal_data.find_personal_data(docs).collect()}
    assert [added[30 + i] for i in range(4)] == [[token] for token in unseen]
    assert added[len(rows) - 3] == ["99-1234"]
    assert added[0] == added[len(rows) - 2] == added[len(rows) - 1] == []


def test_shards_are_gapless_and_growth_moves_documents_to_the_new_one_only(docs, texts):
    rows = sharding.shard_documents(docs, sharding.even_tree(), sharding.with_new_region(sharding.even_tree())).collect()
    data = [(i, (t or "").encode()) for i, t in texts]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(b) + 8, zlib.crc32(b)) for i, b in data)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 24) for r in rows)


def test_more_weight_draws_documents_only_towards_it(spark):
    tree = {"a": {"a1": {0: 1.0}, "a2": {1: 1.0}}, "b": {"b1": {2: 2.0}}}
    heavier = {"a": tree["a"], "b": {"b1": {2: 4.0}}}
    rows = sharding.place(sharding.place(spark.range(6000), "id", tree), "id", heavier, "later").collect()
    assert all(r.later in (r.shard, 2) for r in rows)
    assert 2700 < sum(r.shard == 2 for r in rows) < 3300
    assert 3700 < sum(r.later == 2 for r in rows) < 4300


def test_license_notices(spark):
    rows = [
        (1, "text\nLicensed under CC BY-NC 4.0.\nCC, by"), (2, "Released under the MIT License."), (3, None), (4, ""),
        (5, "All rights\nreserved; under the new licence"), (6, "general public"), (7, "license"),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 3, 8)
    assert found[1].labels == "cc-by,cc-by-nc-4.0" and found[1].base_labels == "cc-by"
    assert found[2].labels == "mit" and found[2].score == 1.0 and found[2].n_base == 0
    assert found[5].labels == "reserved"
    assert [found[i].labels for i in (3, 4, 6, 7)] == [""] * 4 and found[3].n_words == 0


def test_every_license_notice_of_a_line_counts(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0", "released under the MIT License"
    filler = prose(random.Random(4), 60)
    rows = [
        (1, f"{apache} or {mit}"), (2, f"{apache} and the MIT License"), (3, "Released under the Apache License, Version 2.0"),
        (4, f"{mit} {filler} {apache} {filler} Licensed under CC BY-SA 4.0"),
    ]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == found[2] == "apache-2.0,mit" and found[3] == "apache-2.0"
    assert found[4] == "apache-2.0,cc-by,cc-by-sa-4.0,mit"


def test_license_notices_equal_a_search_of_all_windows(spark):
    rng = random.Random(11)
    # Made-up notices without a word in common, so that none covers another.
    notices = [[f"{word}{i}" for word in rng.sample(WORDS, n)] for i, n in enumerate((1, 2, 5, 9, 14))]
    templates = {" ".join(words): f"notice{i}" for i, words in enumerate(notices)}
    rows = []
    for i in range(300):
        kept = [w for words in rng.sample(notices, 2) for w in words if rng.random() < 0.85]
        filler = [rng.choice(WORDS) for _ in range(rng.randrange(40))]
        words = kept + filler
        if i % 2:
            rng.shuffle(words)
        rows.append((i, " ".join(words)))
    want = {}
    for i, text in rows:
        words, best = text.split(), {}
        for notice, label in zip(notices, templates.values(), strict=True):
            size = licenses.WINDOW * len(notice)
            shared = max(len(set(notice) & set(words[at : at + size])) for at in range(len(words) + 1))
            if shared >= licenses.CONTAINMENT * len(notice):
                best[label] = shared / len(notice)
        want[i] = (",".join(sorted(best)), max(best.values(), default=0.0))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), templates).collect()
    assert {r.doc_id: (r.labels, r.score) for r in found} == want
    assert len({labels for labels, _ in want.values()}) > 10


def test_license_notices_run_across_line_breaks(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n{}modification, are permitted provided"
    rows = [
        (1, "Copyright\n\n" + bsd.format("")), (2, bsd.format(" * ")), (3, bsd.format("\n")),
        (4, "Released\r\nunder the\r\nMIT License"),
    ]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: "bsd", 2: "bsd", 3: "", 4: "mit"}


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text", "lang")
    model = language.train(docs.filter(~language.held_out()))
    found = language.predict(docs.filter(language.held_out()), model).collect()
    known = [r for r in found if r.lang is not None and r.text]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known)
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !", None)], docs.schema)
    assert [(r.lang_pred, r.score) for r in language.predict(odd, model).collect()] == [("und", 0.0)] * 3
    assert language.train(odd).languages == []


def test_benchmark_passages_are_found_and_clean_documents_left(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 30)) for i in range(20)] + [(98, None), (99, "too short")]
    rows = []
    for i, text in items[:20]:
        words = text.split()
        words[12] = "other"
        rows += [(i, prose(rng, 50) + " " + text.upper() + "."), (100 + i, " ".join(words)), (200 + i, prose(rng, 90))]
    rows += [(300, None), (301, ""), (302, "too short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert all(leaks[i] == [i] for i in range(20))
    assert sum(leaks[100 + i] == [i] for i in range(20)) >= 18
    assert not any(x for i, x in leaks.items() if i >= 200)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).filter(F.size("leaks") > 0).count() == 0


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(10)
    items = [(n, prose(rng, n)) for n in (81, 200, 1000)]
    rows = []
    for n, text in items:
        words = text.split()
        words[n // 2] = "other"
        rows += [(n, prose(rng, 50) + " " + text), (-n, " ".join(words) + " " + prose(rng, 20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaks = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert leaks == {i: [abs(i)] for i, _ in rows}


def test_copies_of_short_benchmark_items_are_found():
    rng = random.Random(12)
    items = [(i, prose(rng, 3 + i % 8)) for i in range(80)]
    column = pa.array([f"{prose(rng, 20)} {text.upper()}. {prose(rng, 20)}" for _, text in items] + [items[7][1]])
    found = [set(leaks) for leaks in decontamination.Items(items).matches(column)]
    assert all(i in leaks for i, leaks in enumerate(found[:80])) and found[80] == {7}


@pytest.mark.parametrize("percent", [5, 10, 15])
def test_edited_benchmark_passages_are_found(percent):
    rng = random.Random(percent)
    items = [(i, prose(rng, 12 + i % 40)) for i in range(200)]
    passages = []
    for _, text in items:
        letters = list(text)  # made-up typing errors
        for _ in range(len(text) * percent // 100):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "e"])
        passages.append(f"{prose(rng, 40)} {''.join(letters)} {prose(rng, 40)}")
    found = list(decontamination.Items(items).matches(pa.array(passages)))
    assert sum(i in leaks for i, leaks in enumerate(found)) >= 180
    assert all(set(leaks) <= {i} for i, leaks in enumerate(found))


def test_letters_outside_ascii_count_once():
    text = "ночь улица фонарь аптека бессмысленный и тусклый свет живи ещё хоть четверть века"
    items = decontamination.Items([(1, text)])
    passages = [text.replace("фонарь", "фонари"), "é" + text.replace("свет", "цвет"), text[:30], None, "", "é"]
    assert list(items.matches(pa.array(passages))) == [{1: 1}, {1: 1}, {}, {}, {}, {}]


def test_edit_distance_equals_the_plain_table():
    rng = random.Random(3)
    for _ in range(300):
        item, passage = ("".join(rng.choices("abc", k=rng.randrange(n))) for n in (12, 20))
        row = [0] * (len(passage) + 1)
        for i, letter in enumerate(item, 1):
            new = [i]
            for j, other in enumerate(passage, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (letter != other)))
            row = new
        assert decontamination.edit_distance_within(item, passage) == min(row)


def test_edit_distance_within():
    assert decontamination.edit_distance_within("kitten", "a sitting cat") == 2
    assert decontamination.edit_distance_within("abc", "") == 3
