"""A corpus pipeline: raw documents in, clean and deduplicated training text out.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the other tables, and returns a DataFrame.  ``run`` writes each
result as Parquet in the shared checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.bpe import encode_documents, read_vocabulary
from staffcast.llm.decontamination import find_leaks
from staffcast.llm.language import UNKNOWN, predict, train
from staffcast.llm.minhash import drop_near_duplicates
from staffcast.llm.personal_data import redact_personal_data
from staffcast.llm.rows import pack, unpack
from staffcast.session import Stages


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language; fill in missing languages.

    Documents without letters, and all if none has a language to learn from, count
    as unknown.  A language that a document came with stays.
    """
    found = predict(pack(docs), train(docs)).filter(F.col("lang_pred") != UNKNOWN)
    lang = F.coalesce("document.lang", "lang_pred")
    return unpack(found.withColumn("document", F.col("document").withField("lang", lang)), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat an item of ``benchmark``."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return unpack(find_leaks(pack(docs), benchmark).filter(F.size("leaks") == 0), docs.columns)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the text by its kind."""
    clean = redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids that training reads."""
    return encode_documents(docs, read_vocabulary())


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    stages = Stages(spark, "corpus")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    before = None
    for _, stage in STAGES:
        docs = stages.write(stage(spark, docs, data_dir))
        if before is not None:
            stages.drop(before)
        before = docs
    return docs
