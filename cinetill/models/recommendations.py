"""Movie recommendations based on customer segments learned from purchases.

The model is a mixture of multinomials, fitted by hard expectation-maximisation: each customer is
in one segment, and each segment has its own movie popularity, smoothed towards the global one.
Training and scoring are linear in the number of purchases: there is no customer-movie cross join
and no self-join of a customer's purchases.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.models.scores import scaled_log
from cinetill.operators.sales import select_sold_movies
from cinetill.plans.joins import lookup_join, force_shuffle_join, union_all
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow, number_rows
from cinetill.plans.ranking import top_k

# Rank ranges longer than this are split across several tasks.
_RANKS_PER_TASK = 10_000


def purchases_before(
    orders: DataFrame, lines: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Select the distinct ``(customerid, movieid)`` pairs from orders placed before ``cutoff``."""
    past_orders = orders.filter(
        (F.col("orderdate") < cutoff) & F.col("customerid").isNotNull()
    )
    return (
        select_sold_movies(past_orders, lines, products)
        .select("customerid", "movieid")
        .distinct()
    )


def recommend_movies(
    purchases: DataFrame, k: int = 10, segments: int = 48, passes: int = 2
) -> DataFrame:
    """Recommend each buyer the top ``k`` movies among those that only other customers purchased.

    ``score`` is the model's probability that the customer's next purchase is that movie.
    """
    purchases = materialize(purchases)
    buyer_counts = purchases.groupBy("movieid").agg(F.count("*").alias("buyers"))
    global_ranks = number_rows(
        buyer_counts, [F.desc("buyers"), "movieid"], "rank"
    ).select("movieid", "rank", (F.col("buyers") / segments).alias("prior"))
    assignments = materialize(_seed_segments(purchases, global_ranks, segments))
    for _ in range(passes):
        assignments = materialize(_reassign_segments(purchases, assignments, segments))

    # For a customer with n purchases, the segment's top n + k ranks suffice to find k new movies.
    assignments = assignments.withColumn("depth", F.col("bought") + k)
    segment_ranks = _rank_segment_movies(purchases, assignments, global_ranks)
    candidates = lookup_join(
        _explode_ranks(assignments),
        force_shuffle_join(segment_ranks),
        ["segment", "rank"],
    )
    unpurchased = candidates.join(
        force_shuffle_join(purchases), ["customerid", "movieid"], "left_anti"
    )
    segment_size = F.lit(_smoothed_segment_sizes(assignments, segments))[
        F.col("segment") - 1
    ]
    return top_k(unpurchased, "customerid", ["rank"], k).select(
        "customerid",
        "place",
        "movieid",
        (F.col("weight") / segment_size).alias("score"),
    )


def _seed_segments(
    purchases: DataFrame, global_ranks: DataFrame, segments: int
) -> DataFrame:
    """Seed one segment per best seller; assign customers by the least popular seed they bought."""
    seeds = global_ranks.filter(F.col("rank") <= segments)
    return (
        lookup_join(purchases, seeds, "movieid", "left")
        .groupBy("customerid")
        .agg(
            F.count("*").alias("bought"),
            F.coalesce(F.max("rank"), F.lit(1)).cast("int").alias("segment"),
        )
    )


def _smoothed_segment_sizes(assignments: DataFrame, segments: int) -> list[float]:
    """Return each segment's purchase count plus the prior weight (the mean count per segment)."""
    sizes = dict(assignments.groupBy("segment").agg(F.sum("bought")).collect())
    prior = max(sum(sizes.values()), 1) / segments
    return [sizes.get(segment, 0) + prior for segment in range(1, segments + 1)]


def _reassign_segments(
    purchases: DataFrame, assignments: DataFrame, segments: int
) -> DataFrame:
    """Reassign each customer to the segment with the highest leave-one-out purchase likelihood."""
    segment_purchases = lookup_join(
        purchases,
        force_shuffle_join(assignments.select("customerid", "segment")),
        "customerid",
    )
    current_index = F.col("segment") - 1
    prior = F.col("prior")
    movie_weights = (
        segment_purchases.groupBy("movieid")
        .agg(
            (F.count("*") / segments).alias("prior"),
            F.array(
                *(F.count_if(current_index == index) for index in range(segments))
            ).alias("buyers"),
        )
        .withColumn(
            "appeal",
            F.transform("buyers", lambda buyer_count: scaled_log(buyer_count + prior)),
        )
    )
    # Leave-one-out: a customer's own purchase must not count as evidence for their current segment.
    self_contribution = F.col("appeal")[current_index] - scaled_log(
        F.col("buyers")[current_index] - 1 + prior
    )
    customer_weights = (
        lookup_join(segment_purchases, movie_weights, "movieid")
        .groupBy("customerid", "segment")
        .agg(
            F.count("*").alias("bought"),
            F.sum(self_contribution).alias("own_effect"),
            F.array(
                *(F.sum(F.col("appeal")[index]) for index in range(segments))
            ).alias("appeal"),
        )
    )
    sizes = F.lit(_smoothed_segment_sizes(assignments, segments))

    def log_likelihood(log_weight: Column, index: Column) -> Column:
        adjusted_log_weight = log_weight - F.when(
            index == current_index, F.col("own_effect")
        ).otherwise(0)
        return adjusted_log_weight - F.col("bought") * scaled_log(sizes[index])

    best_segment = F.array_position("fits", F.array_max("fits")).cast("int")
    scores = customer_weights.withColumn("fits", F.transform("appeal", log_likelihood))
    return scores.select("customerid", "bought", best_segment.alias("segment"))


def _rank_segment_movies(
    purchases: DataFrame, assignments: DataFrame, global_ranks: DataFrame
) -> DataFrame:
    """Rank each segment's purchased movies plus the global top movies, up to its max ``depth``."""
    purchased = lookup_join(
        purchases, force_shuffle_join(assignments), "customerid"
    ).withColumn("buyers", F.lit(1))
    depths = assignments.groupBy("segment").agg(F.max("depth").alias("depth"))
    popular = (
        _explode_ranks(depths)
        .join(force_shuffle_join(global_ranks), "rank")
        .withColumn("buyers", F.lit(0))
    )
    movie_weights = (
        union_all(
            df.select("segment", "movieid", "buyers") for df in (purchased, popular)
        )
        .groupBy("segment", "movieid")
        .agg(F.sum("buyers").alias("buyers"))
        .join(force_shuffle_join(global_ranks), "movieid")
        .select(
            "segment", "movieid", (F.col("buyers") + F.col("prior")).alias("weight")
        )
    )
    rank_window = BlockWindow(["segment"], [F.desc("weight"), "movieid"])
    return rank_window.running_total(movie_weights, F.lit(1), "rank")


def _explode_ranks(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``rank`` from 1 to its ``depth``."""
    chunk_start = F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_TASK)))
    chunk_end = F.least(F.col("first") + _RANKS_PER_TASK - 1, "depth")
    chunks = df.withColumn("first", chunk_start).repartition(*df.columns, "first")
    return chunks.withColumn("rank", F.explode(F.sequence("first", chunk_end))).drop(
        "first"
    )
