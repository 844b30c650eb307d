"""Main text of pages and near-duplicate vectors, on small rows made up for the test."""

import math

import numpy as np
import pytest

from staffcast.llm import embeddings, html

TEXT = "A paragraph of ordinary length that says something about its subject."


def test_main_text_leaves_out_what_is_around_it(spark):
    page = (
        f"<html><head><title>T</title><script>var a='<p>'</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>"
        f"<header><p>Site</p></header><div id=content><h1>Fish &amp; chips</h1><p>{TEXT}<p>{TEXT}\n  <b>More</b>.</p>"
        f"<div class='ad-box'>Buy this now</div><ul><li>One point</li></ul><p>{TEXT}</p></div>"
        f"<aside>See also</aside><section id='comments'><p>{TEXT * 9}</p></section><footer>&copy; us</footer>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "only text"), (5, "<p"), (6, "<nav>a b c</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in html.extract_main_text(pages).collect()}
    assert found[1].split("\n") == ["Fish & chips", TEXT, f"{TEXT} More.", "One point", TEXT]
    assert [found[i] for i in (2, 3, 5, 6)] == [""] * 4 and found[4] == "only text"
    assert html.extract_main_text(pages.limit(0)).count() == 0


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 32))
    vectors = [c + rng.normal(scale=0.2, size=32) for c in centres for _ in range(6)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1]), (501, [2 * x for x in rows[0][1]]), (502, rows[0][1][:8])]
    odd = [(600, None), (601, [0.0] * 32), (602, [float("nan")] * 32), (603, [None] * 32), (604, []), (605, [1e999] * 32)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame).collect()}
    full = [(i, np.array(v) / np.linalg.norm(v)) for i, v in rows if len(v) == 32]
    links = {i: {j for j, b in full if j != i and a @ b >= 0.95} for i, a in full}
    assert {i: found[i].n_links for i in links} == {i: len(x) for i, x in links.items()}
    for i in links:
        reached, fresh = {i}, {i}
        while fresh := {k for j in fresh for k in links[j]} - reached:
            reached |= fresh
        assert found[i].component_id == min(reached)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in [(502, 0), *odd])


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8))
    near, other = embeddings.nearest_lattice_points(x)
    whole = (near % 2 == 0).all(1) | (near % 2 == 1).all(1)
    assert whole.all() and ((near.sum(1) / 2) % 2 == 0).all()
    distance = ((x - near / 2) ** 2).sum(1)
    assert (distance <= 1 + 1e-9).all() and (distance <= ((x - other / 2) ** 2).sum(1) + 1e-9).all()


@pytest.mark.parametrize("size", [16, 256])
def test_recall_at_the_threshold(spark, size):
    """Pairs of cosine 0.951 among unrelated vectors, laid out as for many more of them."""
    rng = np.random.default_rng(size)
    one = rng.normal(size=(3000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    off = rng.normal(size=one.shape)
    off -= (off * one).sum(axis=1, keepdims=True) * one
    two = 0.951 * one + math.sqrt(1 - 0.951**2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    for n_vectors in (6000, 10**6):
        tables, blocks = embeddings.table_layout(n_vectors)
        (home, probes, code), (home_2, probes_2, code_2) = (embeddings._cells(v, tables, blocks) for v in (one, two))
        meet = [
            not {*a, *b}.isdisjoint(c) or not {*a}.isdisjoint([*c, *d])
            for a, b, c, d in zip(home.tolist(), probes.tolist(), home_2.tolist(), probes_2.tolist(), strict=True)
        ]
        alike = np.bitwise_count((code ^ code_2).view(np.uint64)).sum(axis=1) <= embeddings.MOST_UNLIKE
        assert (np.array(meet) & alike).mean() >= 0.99
