"""Prediction jobs trained on historical data. By default, recent data is held out for testing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.jobs import sized_by_order_lines
from cinetill.models import demand, genres, recommendations
from cinetill.operators.catalogue import select_attribute_values
from cinetill.operators.dimensions import movie_attributes
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.sources.store import load_tables


@sized_by_order_lines
def recommend_movies(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2021, 1, 1), k: int = 10
) -> DataFrame:
    """Recommend movies each customer has not purchased, training on orders before ``cutoff``."""
    tables = load_tables(spark, data_dir).read("shop_orders", "orderdetail", "products")
    return recommendations.recommend_movies(
        recommendations.purchases_before(*tables, cutoff), k
    )


@sized_by_order_lines
def forecast_product_demand(
    spark: SparkSession, data_dir: str, *, start: date = date(2021, 9, 1)
) -> DataFrame:
    """Forecast unit demand per product for three months from ``start`` and flag stockout risk."""
    snapshot = load_tables(spark, data_dir)
    sales_history = demand.quarterly_sales(
        snapshot["shop_orders"], snapshot["orderdetail"], start
    )
    forecasts = demand.forecast_demand(sales_history, snapshot["products"])
    at_risk = (F.col("forecast") > F.col("stock")).eqNullSafe(True)
    forecasts_with_stock = forecasts.join(snapshot["inventory"], "prod_id", "left")
    return forecasts_with_stock.select(*forecasts.columns, at_risk.alias("at_risk"))


def predict_missing_genres(
    spark: SparkSession, data_dir: str, *, held_out_decade: int | None = 2010
) -> DataFrame:
    """Predict a genre for unlabeled movies, which search and related-movie lists otherwise miss.

    Movies from ``held_out_decade`` are excluded from training and also scored, so that prediction
    quality can be evaluated.
    """
    snapshot = load_tables(spark, data_dir)
    is_held_out = F.lit(False)
    if held_out_decade is not None:
        is_held_out = (
            F.col("year_text").startswith(str(held_out_decade // 10)).eqNullSafe(True)
        )
    movies = snapshot["movies"].select("movieid", is_held_out.alias("held_out"))
    known_genres = select_attribute_values(movie_attributes(snapshot), "genre")
    train_labels = materialize(
        lookup_join(known_genres, movies.filter("not held_out"), "movieid", "left_semi")
    )
    movies_to_score = movies.join(
        train_labels.select("movieid").distinct(), "movieid", "left_anti"
    )
    return genres.predict_genres(
        movies_to_score,
        train_labels,
        genres.extract_movie_features(snapshot["movies"], snapshot["credits"]),
    )
