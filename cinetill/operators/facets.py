"""Catalogue facet counts by genre, language and country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.operators.actors import select_role_credits
from cinetill.plans.joins import lookup_join


def catalogue_facets(
    attributes: DataFrame,
    hits: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    movie_threshold: int = 4,
) -> DataFrame:
    """Count movies, search ``hits`` and actors in over ``movie_threshold`` movies per facet value.

    ``attributes`` holds the resolved bridges, with one row per movie and value. The lead actor is
    the one with the most movies for that value, with ties broken by lowest id.
    """
    facet_keys = ["kind", "value_id"]
    flagged_attributes = lookup_join(
        attributes, hits.select("movieid", F.lit(True).alias("hit")), "movieid", "left"
    )
    facet_counts = flagged_attributes.groupBy(*facet_keys, "attr_value").agg(
        F.count("*").alias("movie_count"), F.count("hit").alias("hits")
    )
    frequent_actors = (
        lookup_join(
            select_role_credits(credits, "actor"),
            attributes.select("movieid", *facet_keys),
            "movieid",
        )
        .groupBy(*facet_keys, "actorid")
        .agg(F.count("*").alias("num"))
        .filter(F.col("num") > movie_threshold)
    )
    matched_actors = lookup_join(
        frequent_actors, people.select(F.col("personid").alias("actorid")), "actorid"
    )
    actor_stats = matched_actors.groupBy(facet_keys).agg(
        F.count("*").alias("top_actors"),
        F.min_by("actorid", F.struct(-F.col("num"), "actorid")).alias("lead_actorid"),
        F.max("num").alias("lead_num"),
    )
    return (
        facet_counts.join(actor_stats, facet_keys, "left")
        .fillna({"top_actors": 0})
        .drop("value_id")
    )
