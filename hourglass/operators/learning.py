"""Learn an entry's audit category from its label and duration.

The rules leave some entries without a category (exempt staff, students
missing from the roster). A multinomial logistic regression over hashed
label tokens and the duration, trained with Spark MLlib on the entries the
rules did categorise, suggests a category for those. Training and scoring
are distributed; the model is a few thousand coefficients per class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_FEATURES = 1 << 14


def _features(entries: DataFrame) -> DataFrame:
    return entries.select(
        "*",
        F.lower(F.coalesce(F.col("entry_label"), F.lit(""))).alias("_text"),
        F.log1p(F.greatest(F.coalesce(F.col("minutes").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("_minutes"),
        F.log1p(F.greatest(F.coalesce(F.col("hours"), F.lit(0.0)), F.lit(0.0))).alias("_hours"),
    )


def category_pipeline(max_iter: int = 30, reg: float = 1e-3) -> Pipeline:
    """Token hashing, the duration features and a multinomial logistic regression on ``_y``."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}:]+", minTokenLength=1),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=LABEL_FEATURES),
        VectorAssembler(inputCols=["_tf", "_minutes", "_hours"], outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=max_iter, regParam=reg,
                           family="multinomial"),
    ])


def split_known(audited: DataFrame, holdout_buckets: int = 5) -> tuple[DataFrame, DataFrame]:
    """Categorised entries split into training and held-out parts by a hash of the row."""
    known = audited.where(F.col("category").isNotNull())
    bucket = F.pmod(F.xxhash64(*audited.columns), F.lit(holdout_buckets))
    return known.where(bucket != 0), known.where(bucket == 0)


class CategoryModel:
    """The category names and the fitted feature and regression pipeline."""

    def __init__(self, labels: list[str], pipeline: PipelineModel):
        self.labels = labels
        self.pipeline = pipeline


def fit_category_model(training: DataFrame, max_iter: int = 30) -> CategoryModel:
    indexer = StringIndexer(inputCol="category", outputCol="_y").fit(training)
    indexed = indexer.transform(_features(training))
    return CategoryModel(list(indexer.labels), category_pipeline(max_iter).fit(indexed))


def predict_category(model: CategoryModel, entries: DataFrame) -> DataFrame:
    """Entries with ``predicted_category`` and its probability."""
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=model.labels)
    scored = to_name.transform(model.pipeline.transform(_features(entries)))
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability"))).drop(
        "_text", "_minutes", "_hours", "_y", "_tokens", "_tf", "_x", "rawPrediction", "probability",
        "prediction")


def held_out_accuracy(model: CategoryModel, held_out: DataFrame) -> float:
    scored = predict_category(model, held_out)
    row = scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")


def suggest_categories(audited: DataFrame, max_iter: int = 30) -> DataFrame:
    """Suggested categories for the entries the rules left uncategorised."""
    model = fit_category_model(audited.where(F.col("category").isNotNull()), max_iter)
    missing = audited.where(F.col("category").isNull())
    return predict_category(model, missing).select(
        "ps_number", "student_full_name", "entry_label", "entry_date", "minutes", "hours", "logged_by",
        "predicted_category", "confidence")
