"""Predict a title's average rating from its catalogue attributes.

A Spark ML pipeline: title type one-hot encoded, genres as a binary bag of
words, numeric attributes imputed with a missing-value indicator, votes on a
log scale, then a ridge-regularised linear regression whose strength is picked
on a validation split of the training titles. Training is distributed (the
optimiser aggregates gradients across partitions), and scoring is a
projection, so both scale with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import distinct_items

NUMERIC = ("startYear", "runtimeMinutes", "isAdult")


def rating_features(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Labelled rows: one per rated title, with raw feature columns."""
    rated = basics.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst")
    cols = [
        "tconst",
        F.col("averageRating").cast("double").alias("label"),
        F.coalesce(F.col("titleType"), F.lit("?")).alias("titleType"),
        F.coalesce(distinct_items("genres"), F.array().cast("array<string>")).alias("genre_list"),
        F.log1p(F.coalesce(F.col("numVotes"), F.lit(0)).cast("double")).alias("log_votes"),
    ]
    for c in NUMERIC:
        cols += [
            F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"{c}_value"),
            F.col(c).isNull().cast("double").alias(f"{c}_missing"),
        ]
    return rated.select(*cols)


def rating_pipeline(reg_params=(0.01, 0.1, 1.0, 10.0), seed: int = 7) -> TrainValidationSplit:
    stages = [
        StringIndexer(inputCol="titleType", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_index", outputCol="type_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0),
        VectorAssembler(
            inputCols=["type_vec", "genre_vec", "log_votes"]
            + [f"{c}_value" for c in NUMERIC]
            + [f"{c}_missing" for c in NUMERIC],
            outputCol="features",
        ),
    ]
    regression = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0, maxIter=50)
    grid = ParamGridBuilder().addGrid(regression.regParam, list(reg_params)).build()
    return TrainValidationSplit(
        estimator=Pipeline(stages=stages + [regression]),
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(metricName="rmse"),
        trainRatio=0.8,
        seed=seed,
    )


def predict_ratings(basics: DataFrame, ratings: DataFrame, is_test) -> DataFrame:
    """Fit on rated titles where ``is_test`` is false, predict those where it is
    true. Predictions are clipped to the rating scale 1-10."""
    rows = rating_features(basics, ratings).withColumn("_test", is_test)
    train = rows.where(~F.col("_test") & F.col("label").isNotNull())
    test = rows.where(F.col("_test"))
    model = rating_pipeline().fit(train).bestModel
    return model.transform(test).select(
        "tconst", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0)).alias("predicted_rating")
    )
