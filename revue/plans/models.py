"""Text models: does a reviewer recommend the product, and how many stars.

Both are Spark ML pipelines (tokenize, hash word presence, then logistic
regression) trained on the current reviews whose review id does not end
in 0; reviews whose id ends in 0 are held out for evaluation.  Training
and scoring run on the executors; only model coefficients reach the driver.

The star model is ordinal: one classifier per threshold k = 2..5 learns
whether the rating is at least k, and the prediction is 1 plus the number
of thresholds whose probability is at least one half, the median of the
predicted distribution, which is what minimizes absolute error.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.plans.reports import current_reviews
from revue.session import run_folder

# Hashed vocabulary size of the word-presence features.
FEATURES = 1 << 16
# L2 penalty of the recommend model; the text signal is sparse, so a strong penalty generalizes best.
REG_PARAM = 0.3
# The star model's L2 penalty is RATING_PENALTY / sqrt(training rows): strong on small
# training sets, weaker as evidence grows.
RATING_PENALTY = 45.0


def _text(*cols: str) -> F.Column:
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def held_out(review_id: F.Column) -> F.Column:
    """Evaluation rows: review ids ending in the digit 0."""
    return F.coalesce(review_id.endswith("0"), F.lit(False))


def _written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once, so that no training pass derives the current reviews again."""
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _training_rows(rows: DataFrame) -> DataFrame:
    """Labelled rows that are not held out, in no more partitions than tasks run at a time.

    Every iteration shuffles one gradient of all features for each partition.
    """
    train = rows.filter(F.col("label").isNotNull() & ~held_out(F.col("reviewId")))
    return train.select("label", "features").coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def _features(extra: str | None = None) -> list:
    """Tokenize ``text`` and hash word presence; ``extra`` names an array column of whole tokens to add."""
    words = "words"
    stages = [RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)]
    if extra:
        stages.append(SQLTransformer(statement=f"SELECT *, concat(words, {extra}) AS all_words FROM __THIS__"))
        words = "all_words"
    stages.append(HashingTF(inputCol=words, outputCol="features", numFeatures=FEATURES, binary=True))
    return stages


def recommend_examples(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_reviews(spark, folder, ["reviewDoRecommend", "reviewText", "reviewTitle", "name"])
    answer = F.lower(F.regexp_replace(F.col("reviewDoRecommend"), r"(?U)^\s+|\s+$", ""))
    label = F.when(answer == "true", 1.0).when(answer == "false", 0.0)
    # The product name is one whole token as well as words, so the model can learn a per-product prior.
    name_token = F.array(F.concat(F.lit("name:"), F.coalesce(F.col("name"), F.lit(""))))
    return cur.select(
        "id", "reviewId", _text("reviewText", "reviewTitle", "name").alias("text"),
        name_token.alias("name_token"), label.alias("label"),
    )


def recommend_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each current review recommends the product, from its text, title and product name."""
    examples = recommend_examples(spark, folder)
    featurize = Pipeline(stages=_features("name_token")).fit(examples)
    rows = _written(featurize.transform(examples).select("id", "reviewId", "label", "features"), "recommend-features")
    model = LogisticRegression(maxIter=60, regParam=REG_PARAM).fit(_training_rows(rows))
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select("id", "reviewId", p.alias("probability"), (p >= 0.5).cast("int").alias("predicted"))


def rating_examples(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_reviews(spark, folder, ["reviewRating", "reviewText", "reviewTitle"])
    label = F.when(F.col("reviewRating").between(1, 5), F.col("reviewRating").cast("double"))
    return cur.select("id", "reviewId", _text("reviewText", "reviewTitle").alias("text"), label.alias("label"))


def rating_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted star rating (1 to 5) of each current review from its text and title."""
    examples = rating_examples(spark, folder)
    featurize = Pipeline(stages=_features()).fit(examples)
    rows = _written(featurize.transform(examples).select("id", "reviewId", "label", "features"), "rating-features")
    train = _training_rows(rows)
    penalty = RATING_PENALTY / math.sqrt(max(train.count(), 1))
    predicted = F.lit(1.0)
    scored = rows
    for k in (2, 3, 4, 5):
        at_least = train.withColumn("label", (F.col("label") >= k).cast("double"))
        model = LogisticRegression(maxIter=60, regParam=penalty, probabilityCol=f"p{k}",
                                   rawPredictionCol=f"raw{k}", predictionCol=f"hat{k}").fit(at_least)
        scored = model.transform(scored).drop(f"raw{k}", f"hat{k}")
        predicted = predicted + (vector_to_array(f"p{k}")[1] >= 0.5).cast("double")
    return scored.select("id", "reviewId", predicted.alias("predicted"))
