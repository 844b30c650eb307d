"""Feature encoding: vectors, label ranks, categorical recoding, scaling."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.session import cut_lineage


def feature_array(cols: list[str]):
    """The columns as one ``array<double>`` in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Rows with no null among ``cols`` and an MLlib vector ``out`` of them."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="skip").transform(df.dropna(subset=cols))


def index_labels(df: DataFrame, col: str) -> DataFrame:
    """Each distinct non-null label with its frequency and 0-based frequency
    rank; ties order by the label's decimal text compared as strings (so 10
    comes before 2), as a string indexer orders them."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")).agg(F.count(F.lit(1)).alias("frequency"))
    order = [F.col("frequency").desc(), F.col("label").cast("string")]
    # Labels may be as many as distinct sales amounts: each task ranks one range of them.
    # The ranges are written, so that both their sizes and the ranks come from the same ones.
    ranges = cut_lineage(counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, at most as many as there are shuffle partitions.
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranges.withColumn("_rank", rank).join(F.broadcast(starts), "_range")
    return ranked.select("label", "frequency", (F.col("_start") + F.col("_rank") - 1).cast("double").alias("label_index"))


def index_categorical_features(vectors: DataFrame, names: list[str], max_categories: int = 4, col: str = "features") -> DataFrame:
    """(feature, value, category) for every feature with at most
    ``max_categories`` distinct values: 0.0 gets category 0 when present, the
    other values follow in ascending order.

    MLlib's vector indexer finds the categories with a bounded per-partition
    set per feature, so only category maps reach the driver.
    """
    model = VectorIndexer(inputCol=col, outputCol="_indexed", maxCategories=max_categories).fit(vectors)
    rows = [
        (names[i], float(v), float(c))
        for i, mapping in sorted(model.categoryMaps.items())
        for v, c in mapping.items()
    ]
    spark: SparkSession = vectors.sparkSession
    return spark.createDataFrame(rows, "feature string, value double, category double")


def standardize(train: DataFrame, df: DataFrame, cols: list[str], out: str = "scaled") -> DataFrame:
    """Scale ``cols`` by the training rows' mean and sample standard deviation
    (0 where the deviation is 0) into an ``array<double>`` column ``out``."""
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    parts = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if s is None or s == 0 or s != s:
            parts.append(F.lit(0.0))
        else:
            parts.append((F.col(c).cast("double") - F.lit(m)) / F.lit(s))
    return df.withColumn(out, F.array(*parts))
