"""Stages of the corpus pipeline on odd rows made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

TEXT = "The old harbour master counted {} grey boats before the storm came in from the west and then he went home to sleep"
CLASHES = ["score", "row", "rows", "other", "base", "added", "spans", "leaks", "lang_pred", "document", "group_key", "copies"]


@pytest.fixture(scope="module")
def docs(spark):
    long_text = " ".join(TEXT.format(f"{i} {i * 7}") for i in range(40))
    rows = [
        (1, long_text, "en"), (2, long_text + " again", None), (2, "Write to jo@example.org about the new garden fence today", "en"),
        (2, "Write to jo@example.org about the new garden fence today", "en"), (None, long_text, "en"), (None, "Nobody numbered this short and lonely text", None),
        (3, None, "en"), (4, "", None), (5, " ?! 12 ", None), (6, "What a singular and unrepeatable remark that was", None),
    ]
    frame = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, n_chars int")
    return frame.withColumn("source", F.lit("web")).withColumns({name: F.lit(f"own {name}") for name in CLASHES})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, "a singular and unrepeatable remark that was"), (None, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(path, "benchmark.parquet"))
    return path


def _ids(docs):
    return sorted((r.doc_id or 0 for r in docs.collect()))


@pytest.mark.parametrize("name, kept", [
    ("language", [0, 0, 1, 2, 2, 2, 6]),
    ("near_duplicates", [0, 1, 2, 3, 4, 5, 6]),
    ("decontamination", [0, 0, 1, 2, 2, 2, 3, 4, 5]),
    ("personal_data", [0, 0, 1, 2, 2, 2, 3, 4, 5, 6]),
    ("tokens", [0, 0, 1, 2, 2, 2, 3, 4, 5, 6]),
])
def test_stage_keeps_the_right_rows_and_all_columns(spark, docs, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, docs, folder)
    assert _ids(found) == kept
    assert found.columns[: len(docs.columns)] == docs.columns
    for column in CLASHES:
        assert found.filter(F.col(column) != f"own {column}").isEmpty()
    texts = {r.text for r in found.collect()}
    if name == "personal_data":
        assert "Write to <EMAIL> about the new garden fence today" in texts
        assert found.filter("n_chars <> length(text)").isEmpty()
    else:
        assert texts <= {r.text for r in docs.collect()}
    assert stage(spark, docs.limit(0), folder).count() == 0
