"""Part-time headcount models over the weekly staffing feed.

Rows: clean weekly staffing rows with the five features (week key, demand,
scheduled and fixed hours, FT count) and the PT count all present.  A seeded
hash sends about 20% of rows to test.  Each model code is fitted as a
regressor on PT values and as a classifier over the training PT values; the
sweep measures both on the test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators import features as feat
from staffcast.operators import metrics, mllib_models, splits
from staffcast.plans.ingest import clean_staffing_weeks
from staffcast.session import cut_lineage, write_result

PT_FEATURES = ["week_key", "demand_hrs", "sched_hrs", "fixed_hrs", "ft_count"]
LABEL = "pt_count"
SEED = 42


def assembled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with no null feature, as a feature vector; label kept as is."""
    return feat.assemble(clean_staffing_weeks(spark, data_dir), PT_FEATURES)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the 80/20 ``is_test`` flag, materialized once for all fits."""
    rows = clean_staffing_weeks(spark, data_dir).dropna(subset=[*PT_FEATURES, LABEL])
    flagged = splits.split_random(rows, 0.2, seed=SEED)
    return cut_lineage(feat.assemble(flagged, PT_FEATURES).withColumn("label", F.col(LABEL).cast("double")))


def _out(scored: DataFrame) -> DataFrame:
    return scored.select("store_id", "week_key", F.col(LABEL).alias("actual"), F.col("prediction").cast("double"))


def regression(code: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        rows = split_rows(spark, data_dir)
        train, test = rows.where(~F.col("is_test")), rows.where("is_test")
        return _out(mllib_models.fit_predict_regression(code, train, test, "label", PT_FEATURES, seed=SEED))

    job.__doc__ = f"Weekly PT headcount predicted by the {code} regressor on the 20% test rows."
    return job


def classification(code: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        rows = split_rows(spark, data_dir)
        train, test = rows.where(~F.col("is_test")), rows.where("is_test")
        return _out(mllib_models.fit_predict_classification(code, train, test, "label", seed=SEED))

    job.__doc__ = f"Weekly PT headcount predicted as a class by the {code} classifier on the 20% test rows."
    return job


decision_tree_regression = regression("DT")
random_forest_regression = regression("RF")
gbt_regression = regression("GBT")
decision_tree_classification = classification("DT")
random_forest_classification = classification("RF")
gbt_classification = classification("GBT")


def fit_predict_regression(spark: SparkSession, data_dir: str, codes=("LR", "DT", "RF", "GBT")) -> DataFrame:
    """Test predictions of every regression code, stacked with a ``model`` column."""
    rows = split_rows(spark, data_dir)
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    parts = [
        _out(mllib_models.fit_predict_regression(c, train, test, "label", PT_FEATURES, seed=SEED)).withColumn("model", F.lit(c))
        for c in codes
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "store_id", "week_key", "actual", "prediction")


def fit_predict_classification(spark: SparkSession, data_dir: str, codes=("DT", "RF", "GBT")) -> DataFrame:
    """Decoded test predictions of every classification code, stacked."""
    rows = split_rows(spark, data_dir)
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    parts = [
        _out(mllib_models.fit_predict_classification(c, train, test, "label", seed=SEED)).withColumn("model", F.lit(c))
        for c in codes
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "store_id", "week_key", "actual", "prediction")


def part_time_model_sweep(spark: SparkSession, data_dir: str, codes=("DT", "RF"), out_dir: str | None = None) -> DataFrame:
    """Test-set MSE, RMSE and MAE of each code as regressor and classifier.

    Writes tables ``part_time_predictions`` and ``part_time_metrics`` and
    returns the latter.
    """
    rows = split_rows(spark, data_dir)
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    counts = rows.agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test")).first()
    parts = []
    for c in codes:
        reg = _out(mllib_models.fit_predict_regression(c, train, test, "label", PT_FEATURES, seed=SEED))
        clf = _out(mllib_models.fit_predict_classification(c, train, test, "label", seed=SEED))
        parts.append(reg.withColumn("model", F.lit(c)).withColumn("task", F.lit("regression")))
        parts.append(clf.withColumn("model", F.lit(c)).withColumn("task", F.lit("classification")))
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    preds = write_result(preds, "part_time_predictions", out_dir)
    m = metrics.regression_metrics(preds, ["model", "task"])
    found = m.select(
        "model", "task", F.lit(counts["n_train"]).cast("bigint").alias("n_train"),
        F.lit(counts["n_test"]).cast("bigint").alias("n_test"), "mse", "rmse", "mae",
    )
    return write_result(found, "part_time_metrics", out_dir)


def pt_rank_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original sweep's behaviour: a depth-5 tree regressing the PT
    frequency rank (indexed over all rows, test rows included)."""
    rows = split_rows(spark, data_dir)
    ranks = feat.index_labels(clean_staffing_weeks(spark, data_dir), LABEL).select(F.col("label").alias(LABEL), F.col("label_index").alias("actual_index"))
    ranked = rows.join(ranks, LABEL)
    train, test = ranked.where(~F.col("is_test")), ranked.where("is_test")
    scored = mllib_models.fit_predict_regression("DT", train, test, "actual_index", PT_FEATURES, seed=SEED)
    return scored.select("store_id", "week_key", "actual_index", F.col("prediction").cast("double"))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each PT count with its frequency and frequency rank."""
    return feat.index_labels(clean_staffing_weeks(spark, data_dir), LABEL).select(
        F.col("label").cast("int").alias("label"), "frequency", "label_index"
    )


def assemble_staffing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with all five features present, packed into one array per row."""
    rows = clean_staffing_weeks(spark, data_dir).dropna(subset=PT_FEATURES)
    return rows.select("store_id", "week_key", feat.feature_array(PT_FEATURES).alias("features"), "pt_count")


def index_categorical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the PT features with at most four distinct values."""
    return feat.index_categorical_features(assembled_rows(spark, data_dir), PT_FEATURES, max_categories=4)
