"""Personal data in documents: formats first, then what stands in like places.

E-mail addresses, IP addresses, card numbers and phone numbers have a format of
their own.  They are the seeds of a bootstrap: the word before a seed and the
word after it are lexical patterns, whatever the seed looks like.  Patterns and
the tokens they extract form a graph, on which trust flows back and forth: a
pattern is as good as the tokens it extracts, a token as good as the patterns
that extract it, and trusted tokens are seeds of the next round.  Tokens that no
format covers but trusted patterns do are reported as kind ``id``.

All of it is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.rows import pack, unpack
from staffcast.session import Stages

# Formats by kind, in the order in which spans of equal start are listed. Possessive
# repeats and the condition on where a match may start keep long runs linear.
_MAIL = "A-Za-z0-9._%+-"
FORMATS = {
    "email": rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a format to be worth searching.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{10,}+", "phone": r"\+[0-9]"}
KINDS = (*FORMATS, "id")
CARD_DIGITS, PHONE_DIGITS = (12, 19), (9, 15)

# Tokens that may be identifiers: letters and digits in groups, with five digits or more. Groups are
# parted by single signs, or by spaces between digits, as in "(555) 010 1234" and "AB-12/345".
TOKEN = (
    r"(?<![0-9A-Za-z]|[0-9A-Za-z][_./-])(?:\([0-9]++\) ?+|(?:[A-Za-z]++[_./-]?+)*+)"
    r"[0-9][0-9A-Za-z]*+(?:[_./-][0-9A-Za-z]++| [0-9]{2,}+(?![0-9A-Za-z]))*+"
)
TOKEN_DIGITS = 5
# How far before and after a match its context is looked for.
CONTEXT_CHARS = 40
ROUNDS = 3
# Trust from which a token counts, trusted tokens that a pattern must have met, and their least share.
TRUST, LEAST_SEEDS, LEAST_WORTH = 0.8, 5, 0.5

_SPANS = "array<struct<start:int,end:int,match:string>>"


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a span that has the format of ``kind`` can be one."""

    def valid(span: Column) -> Column:
        match = span["match"]
        digits = F.regexp_replace(match, "[^0-9]", "")
        if kind == "ip":
            parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
            return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
        if kind == "card":
            return F.length(digits).between(*CARD_DIGITS) & F.call_function("luhn_check", digits)
        if kind == "phone":
            return F.length(digits).between(*PHONE_DIGITS)
        return F.lit(True)

    return valid


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _located(text: Column, pattern: str) -> Column:
    """All matches of a pattern with start and end in characters."""

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(matches))
    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found")), add)["found"]


def _with_formats(docs: DataFrame) -> DataFrame:
    """Add ``base``, the spans of all formats, and ``other``, further identifiers, with their context."""
    none = F.array().cast(_SPANS)

    def described(rank: int, kind: str) -> Callable[[Column], Column]:
        def describe(span: Column) -> Column:
            before = F.substring(
                F.col("text"), F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                F.least(span["start"], F.lit(CONTEXT_CHARS)),
            )
            after = F.substring(F.col("text"), span["end"] + 1, F.lit(CONTEXT_CHARS))
            return F.struct(
                span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"),
                F.lit(kind).alias("kind"), span["match"].alias("match"),
                F.lower(F.regexp_extract(before, r"(\S+)\s*$", 1)).alias("before"),
                F.lower(F.regexp_extract(after, r"^[^\p{L}\p{N}]*+([\p{L}\p{N}]++)", 1)).alias("after"),
            )

        return describe

    base = []
    for rank, (kind, pattern) in enumerate(FORMATS.items()):
        found = F.when(F.col("text").rlike(HINTS[kind]), _located(F.col("text"), pattern)).otherwise(none)
        base.append(F.transform(F.filter(found, _valid(kind)), described(rank, kind)))
    docs = docs.withColumn("base", F.coalesce(F.array_sort(F.concat(*base)), F.array()))
    tokens = F.when(F.col("text").rlike("[0-9]"), _located(F.col("text"), TOKEN)).otherwise(none)
    free = F.filter(
        F.filter(tokens, lambda t: F.length(F.regexp_replace(t["match"], "[^0-9]", "")) >= TOKEN_DIGITS),
        lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])),
    )
    return docs.withColumn("other", F.coalesce(F.transform(free, described(len(FORMATS), KINDS[-1])), F.array()))


def _patterns(span: Column) -> Column:
    """The lexical patterns of a span: the word before it and the word after it."""
    sides = [F.when(span[side] != "", F.xxhash64(F.lit(side), span[side])) for side in ("before", "after")]
    return F.array_compact(F.array(*sides))


def _trusted(found: DataFrame, stages: Stages) -> DataFrame:
    """Row and span of every further identifier that trusted patterns extract."""
    token = F.xxhash64("span.match").alias("token")
    pattern = F.explode(_patterns(F.col("span"))).alias("pattern")
    seeds = found.select(F.explode("base").alias("span")).select(pattern, token, F.lit(1.0).alias("seed"))
    others = found.select("row", F.explode("other").alias("span"))
    edges = stages.write(
        seeds.unionByName(others.select(pattern, token, F.lit(0.0).alias("seed")))
        .groupBy("pattern", "token")
        .agg(F.max("seed").alias("seed"))
        .withColumn("trust", F.col("seed"))
    )
    for _ in range(ROUNDS):
        patterns = (
            edges.groupBy("pattern")
            .agg(F.avg("trust").alias("worth"), F.count_if(F.col("trust") >= TRUST).alias("seeds"))
            .filter((F.col("seeds") >= LEAST_SEEDS) & (F.col("worth") >= LEAST_WORTH))
        )
        doubt = F.sum(F.log(F.greatest(1 - F.coalesce("worth", F.lit(0.0)), F.lit(1e-9))))
        tokens = (
            edges.join(patterns, "pattern", "left")
            .groupBy("token")
            .agg(F.greatest(F.max("seed"), 1 - F.exp(doubt)).alias("trust"))
        )
        after = stages.write(edges.drop("trust").join(tokens, "token"))
        stages.drop(edges)
        edges = after
    trusted = edges.filter((F.col("seed") == 0) & (F.col("trust") >= TRUST)).select("token").distinct()
    return others.withColumn("token", token).join(trusted, "token").groupBy("row").agg(F.collect_list("span").alias("added"))


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the personal data in ``text`` to each row of ``docs``.

    The new columns are ``base`` with the spans of all formats and ``added`` with
    those that context gives away.  Both are arrays of structs with ``start``
    and ``end`` in characters (end exclusive), ``kind``, ``match``, ``before``
    and ``after``, the words around it, in order of start and kind.  A null or empty text has
    none.  ``keep`` names the columns of ``docs`` to return; by default all.
    """
    stages = Stages(docs.sparkSession, "personal-data")
    docs = docs.drop("base", "other", "added", "row")
    kept = docs.columns if keep is None else keep
    searched = _with_formats(docs.withColumn("row", F.monotonically_increasing_id()))
    found = stages.write(searched.select(*kept, "row", "base", "other"))
    added = stages.write(_trusted(found, stages))
    result = found.drop("other").join(added, "row", "left")
    none = F.array().cast(added.schema["added"].dataType)
    return result.select(*kept, "base", F.array_sort(F.coalesce("added", none)).alias("added"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``<EMAIL>``."""

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        covered = span["start"] < done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(covered, done["out"]).otherwise(F.concat(done["out"], gap, mark)).alias("out"),
        )

    found = find_personal_data(pack(docs)).withColumn("spans", F.array_sort(F.concat("base", "added")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate("spans", start, replace)
    rest = F.substring(F.col("text"), done["at"] + 1, F.length("text"))
    clean = F.when(F.size("spans") > 0, F.concat(done["out"], rest)).otherwise(F.col("text"))
    return unpack(found.select("document", clean.alias("text")), docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind, spans and their digest."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = find_personal_data(docs, keep=["doc_id"])

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS]
    return found.select(
        "doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )
