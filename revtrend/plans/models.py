"""Models learned from review text.

``rating_from_text`` predicts a review's star rating from its headline and body with a Spark ML
pipeline: a regex tokenizer, hashed term frequencies (no vocabulary is collected to the
driver), IDF weighting and multinomial logistic regression. Training is distributed L-BFGS,
one Spark job per iteration. Reviews dated 2014 are held out as the test set, so the score is
measured on later reviews than the model saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtrend.functions.time import review_year
from revtrend.plans.top_categories import dedup_review_records
from revtrend.session import fresh_work_dir
from revtrend.sources.tables import load_raw_reviews

STARS = [1.0, 2.0, 3.0, 4.0, 5.0]
TEST_YEAR = 2014
TOKEN_PATTERN = r"[^\p{L}\p{N}']+"


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """Dated reviews with a whole-star rating, with ``label`` (stars - 1), ``text`` and ``is_test``."""
    usable = reviews.where(F.col("overall").isin(*STARS) & F.col("unixReviewTime").isNotNull())
    text = F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.coalesce("reviewText", F.lit("")))
    return usable.select(
        "reviewerID",
        "asin",
        "unixReviewTime",
        "overall",
        (F.col("overall") - F.lit(1.0)).alias("label"),
        text.alias("text"),
        (review_year("unixReviewTime") == F.lit(TEST_YEAR)).alias("is_test"),
    )


def rating_pipeline(num_features: int = 1 << 16, max_iter: int = 25, reg_param: float = 0.02) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param, tol=1e-4),
        ]
    )


def majority_star(train: DataFrame) -> float:
    """The most frequent rating among training rows, ties going to the higher star (five rows at most)."""
    top = train.groupBy("overall").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("overall")).first()
    return float(top["overall"]) if top else STARS[-1]


def rating_from_text(spark: SparkSession, reviews: DataFrame, model_dir: str, predictions_dir: str) -> DataFrame:
    """Train on reviews before 2014, predict every 2014 review, save both, and score against the majority class.

    Returns one row: ``split`` 'test', test ``rows``, the majority-class ``baseline`` accuracy
    and the model's ``accuracy``.
    """
    rows = usable_reviews(reviews)
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    model = rating_pipeline().fit(train)
    model.write().overwrite().save(model_dir)
    predicted = PipelineModel.load(model_dir).transform(test).select(
        "reviewerID", "asin", "unixReviewTime", "overall", (F.col("prediction") + F.lit(1.0)).alias("predicted_stars")
    )
    predicted.write.mode("overwrite").parquet(predictions_dir)
    scored = spark.read.parquet(predictions_dir)
    top = majority_star(train)
    return scored.agg(
        F.lit("test").alias("split"),
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("overall") == F.lit(top)).cast("double")).alias("baseline"),
        F.avg((F.col("predicted_stars") == F.col("overall")).cast("double")).alias("accuracy"),
    )


def run_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "rating_from_text")
    reviews = dedup_review_records(load_raw_reviews(spark, data_dir))
    return rating_from_text(spark, reviews, f"{work}/model", f"{work}/predictions")
