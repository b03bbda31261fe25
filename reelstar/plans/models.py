"""Learned estimates over the catalogue with Spark ML: a rating model and income imputation.

Both models train distributed gradient-boosted trees on one feature row per
movie id, built with joins and aggregations:

* numeric attributes of the movie rows (duration, publication year, stated
  year, title length, list sizes), with missing values filled and flagged;
* the movie's genre labels as a multi-hot vector (labels compared after
  trimming and lower-casing);
* vote and rating counts of its ratings rows where the model may use them.

Movies whose id ends in ``0`` are a fixed holdout: they are never used for
fitting, so their error measures generalisation.  Fitted models are stored
with Spark ML's writer.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions.text import split_list


def is_holdout(movie_id: F.Column) -> F.Column:
    return movie_id.endswith("0")


def movie_features(movie: DataFrame, genre: DataFrame, ratings: DataFrame, with_ratings: bool) -> DataFrame:
    """One feature row per distinct movie id (columns named ``f_*`` plus ``genres``)."""
    m = movie.groupBy("movie_id").agg(
        F.max(F.when(F.col("duration") > 0, F.col("duration"))).cast("double").alias("duration"),
        F.max(F.year("date_published")).cast("double").alias("pub_year"),
        F.max("yearr").cast("double").alias("yearr"),
        F.max(F.length("title")).cast("double").alias("title_len"),
        F.max(F.size(split_list(F.col("languages")))).cast("double").alias("n_languages"),
        F.max(F.size(split_list(F.col("country")))).cast("double").alias("n_countries"),
        F.max(F.when(F.col("worldwide_gross_income") > 0, F.log10(F.col("worldwide_gross_income").cast("double"))))
        .alias("log_income"),
        F.max(F.col("production_company").isNull().cast("double")).alias("no_company"),
    )
    g = genre.select("movie_id", F.lower(F.trim(F.col("genre"))).alias("g")).distinct().groupBy("movie_id").agg(
        F.collect_list("g").alias("genres")
    )
    r = ratings.groupBy("movie_id").agg(
        F.max(F.log1p(F.col("total_votes").cast("double"))).alias("log_votes"),
        F.max("avg_rating").cast("double").alias("rating"),
        F.max("median_rating").cast("double").alias("median"),
    )
    f = m.join(g, "movie_id", "left").join(r, "movie_id", "left")
    f = f.withColumn("genres", F.coalesce(F.col("genres"), F.array().cast("array<string>")))
    numeric = ["duration", "pub_year", "yearr", "title_len", "n_languages", "n_countries", "no_company", "log_votes"]
    if with_ratings:
        numeric += ["rating", "median"]
    else:
        numeric += ["log_income"]
    cols = [F.col("movie_id"), F.col("genres"), F.size("genres").cast("double").alias("f_n_genres")]
    for c in numeric:
        cols.append(F.coalesce(F.col(c), F.lit(-1.0)).alias(f"f_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"f_{c}_missing"))
    return f.select(*cols)


def _pipeline(feature_cols: list[str], labels: int, loss: str, seed: int = 7) -> Pipeline:
    genres = CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True, minDF=1.0, vocabSize=max(1, labels))
    assemble = VectorAssembler(inputCols=["genre_vec", *feature_cols], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, stepSize=0.1,
                       lossType=loss, seed=seed, subsamplingRate=0.8)
    return Pipeline(stages=[genres, assemble, gbt])


def _fit(features: DataFrame, labels: DataFrame, loss: str) -> PipelineModel:
    train = features.join(labels, "movie_id").where(~is_holdout(F.col("movie_id")))
    feature_cols = [c for c in features.columns if c.startswith("f_")]
    labels_in_use = train.select(F.explode("genres")).distinct().count()
    return _pipeline(feature_cols, labels_in_use, loss).fit(train)


def rating_labels(ratings: DataFrame) -> DataFrame:
    """avg_rating of movies with exactly one distinct ratings row."""
    d = ratings.distinct().groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("avg_rating").cast("double").alias("label")
    )
    return d.where(F.col("_n") == 1).select("movie_id", "label")


def rating_predictor(movie: DataFrame, genre: DataFrame, ratings: DataFrame,
                     model_path: str | None = None) -> DataFrame:
    """Predicted mean rating for every distinct movie id; the model may be stored at ``model_path``."""
    features = movie_features(movie, genre, ratings, with_ratings=False)
    model = _fit(features, rating_labels(ratings), "squared")
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(features).select("movie_id", F.col("prediction").cast("double").alias("predicted_rating"))


def income_labels(movie: DataFrame) -> DataFrame:
    """log10 income of movies whose distinct rows all carry the same positive income."""
    d = movie.distinct().groupBy("movie_id").agg(
        F.min("worldwide_gross_income").alias("_lo"), F.max("worldwide_gross_income").alias("_hi"),
        F.count(F.lit(1)).alias("_n"), F.count("worldwide_gross_income").alias("_nn"),
    )
    agree = (F.col("_lo") == F.col("_hi")) & (F.col("_n") == F.col("_nn")) & (F.col("_lo") > 0)
    return d.where(agree).select("movie_id", F.log10(F.col("_lo").cast("double")).alias("label"))


def income_imputation(movie: DataFrame, genre: DataFrame, ratings: DataFrame,
                      model_path: str | None = None) -> DataFrame:
    """Estimated income for movies with no positive income, and for every labelled holdout movie."""
    features = movie_features(movie, genre, ratings, with_ratings=True)
    labels = income_labels(movie)
    model = _fit(features, labels, "absolute")
    if model_path:
        model.write().overwrite().save(model_path)
    positive = movie.where(F.col("worldwide_gross_income") > 0).select("movie_id").distinct()
    missing = features.select("movie_id").join(positive, "movie_id", "left_anti")
    holdout = labels.where(is_holdout(F.col("movie_id"))).select("movie_id")
    wanted = missing.unionByName(holdout).distinct()
    scored = model.transform(features.join(wanted, "movie_id"))
    return scored.select("movie_id", F.pow(F.lit(10.0), F.col("prediction")).alias("income_estimate"))
