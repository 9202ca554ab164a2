"""Naive Bayes genre classification, using a movie's credited people and title words as features.

The model is a table of counts that is joined to the movies, so it scales with the catalogue instead
of having to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.models.scores import scaled_log
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ranking import top_k

# Pseudo-count of movies added to each feature, distributed according to the genre priors.
SMOOTHING = 8


def extract_movie_features(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Return each movie's distinct hashed features: its credited people and title words."""
    person_features = credits.select("movieid", F.xxhash64("personid").alias("clue"))
    word = F.explode(F.regexp_extract_all(F.lower("movietitle"), F.lit(r"\p{L}+"), 0))
    title_words = movies.select("movieid", word.alias("word"))
    return person_features.union(
        title_words.select("movieid", F.xxhash64("word"))
    ).distinct()


def predict_genres(
    targets: DataFrame, labels: DataFrame, features: DataFrame
) -> DataFrame:
    """Add the most likely ``genre`` to the target movies, training on ``(movieid, genre)`` labels.

    Movies with no features seen in training get the most common genre, or null without labels.
    """
    genre_counts = materialize(
        labels.groupBy("genre").agg(F.count("*").alias("movies"))
    )
    most_common = genre_counts.orderBy(F.desc("movies"), "genre").first()
    fallback = F.lit(most_common["genre"] if most_common else None).cast("string")
    labelled_count = max(labels.select("movieid").distinct().count(), 1)

    prior = F.col("movies") / labelled_count
    feature_counts = (
        lookup_join(features, labels, "movieid").groupBy("clue", "genre").count()
    )
    feature_weights = lookup_join(feature_counts, genre_counts, "genre").select(
        "clue",
        "genre",
        scaled_log(prior).alias("log_prior"),
        scaled_log(1 + F.col("count") / (SMOOTHING * prior)).alias("support"),
    )
    scores = (
        lookup_join(
            lookup_join(features, targets, "movieid", "left_semi"),
            feature_weights,
            "clue",
        )
        .groupBy("movieid", "genre")
        .agg((F.max("log_prior") + F.sum("support")).alias("score"))
    )
    predictions = top_k(scores, "movieid", [F.desc("score"), "genre"], 1).select(
        "movieid", "genre"
    )
    return targets.join(predictions, "movieid", "left").withColumn(
        "genre", F.coalesce("genre", fallback)
    )
