"""Tests that the models outperform naive baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import pytest
from pyspark.sql import functions as F

from cinetill.jobs import predictions
from cinetill.models.recommendations import recommend_movies
from cinetill.sources.store import load_tables
from tests.support import to_multiset, get_broadcast_operators, run_sql


@pytest.fixture
def altered(spark, sample_shop, out_dir):
    """Provide a factory that copies the sample shop, transforms one table and returns the path."""

    def make_modified_shop(table_name, transform) -> str:
        shop = load_tables(spark, sample_shop)
        return (
            shop.branch(out_dir).publish({table_name: transform(shop[table_name])}).root
        )

    return make_modified_shop


def test_recommendations_outperform_popularity_baseline(spark, sample_shop, altered):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, movie, year in run_sql(
        sample_shop,
        """SELECT customerid, movieid, year(orderdate)
           FROM shop_orders JOIN orderdetail USING (orderid) JOIN products USING (prod_id)
           WHERE quantity > 0
             AND COLUMNS(['status', 'customerid', 'movieid', 'orderdate']) IS NOT NULL""",
    ).fetchall():
        (train if year < 2021 else holdout)[customer].add(movie)
    buyer_counts = Counter(movie for movies in train.values() for movie in movies)
    best_sellers = sorted(buyer_counts, key=lambda movie: (-buyer_counts[movie], movie))
    baseline_hits = sum(
        len(
            holdout[customer]
            & set(islice((m for m in best_sellers if m not in customer_movies), 10))
        )
        for customer, customer_movies in train.items()
    )

    rows = predictions.recommend_movies(spark, sample_shop).orderBy("place").collect()
    assert (
        sum(row.movieid in holdout[row.customerid] for row in rows)
        > 1.5 * baseline_hits
    )
    recommendations = defaultdict(list)
    for row in rows:
        recommendations[row.customerid].append(row)
    assert recommendations.keys() == train.keys()
    for customer, customer_movies in recommendations.items():
        assert (
            len(
                {row.movieid for row in customer_movies}
                & buyer_counts.keys() - train[customer]
            )
            == 10
        )
        assert [row.place for row in customer_movies] == list(range(1, 11))
        assert [row.score for row in customer_movies] == sorted(
            (row.score for row in customer_movies), reverse=True
        )

    train_only_shop = altered(
        "shop_orders",
        lambda orders: orders.filter("year(orderdate) < 2021").repartition(3),
    )
    assert to_multiset(
        predictions.recommend_movies(spark, train_only_shop)
    ) == to_multiset(rows)


def test_recommends_all_candidates_when_fewer_than_limit(frame):
    movies_by_customer = {1: range(14), 2: range(11), 3: [13], 4: [20]}
    purchases = frame(
        "customerid bigint, movieid bigint",
        [(c, m) for c in movies_by_customer for m in movies_by_customer[c]],
    )
    rows = recommend_movies(purchases, segments=3, passes=1).collect()
    assert Counter(row.customerid for row in rows) == {1: 1, 2: 4, 3: 10, 4: 10}
    assert {row.movieid for row in rows if row.customerid == 2} == {11, 12, 13, 20}


def test_exploded_candidate_ranks_are_not_broadcast(frame):
    purchases = frame(
        "customerid bigint, movieid bigint", [(n % 9, n) for n in range(2000)]
    )
    assert "Generate" not in get_broadcast_operators(
        recommend_movies(purchases, segments=3, passes=0)
    )


def test_forecast_outperforms_last_quarter_baseline(spark, sample_shop, altered):
    ground_truth = run_sql(
        sample_shop,
        """SELECT prod_id, any_value(stock),
                  coalesce(sum(quantity) FILTER (day BETWEEN '2021-06-01' AND '2021-08-31'), 0),
                  coalesce(sum(quantity) FILTER (day BETWEEN '2021-09-01' AND '2021-11-30'), 0)
           FROM products LEFT JOIN inventory USING (prod_id) LEFT JOIN (
               SELECT prod_id, quantity, orderdate AS day
               FROM orderdetail JOIN shop_orders USING (orderid)
               WHERE status IS NOT NULL AND quantity > 0
           ) USING (prod_id)
           GROUP BY prod_id ORDER BY prod_id""",
    ).fetchall()
    rows = (
        predictions.forecast_product_demand(spark, sample_shop)
        .orderBy("prod_id")
        .collect()
    )
    total_abs_error = 0
    for row, (product_id, stock, last_units, actual) in zip(
        rows, ground_truth, strict=True
    ):
        assert (row.prod_id, row.last_units) == (
            product_id,
            last_units,
        ) and row.forecast >= 0
        assert row.at_risk is (stock is not None and row.forecast > stock)
        total_abs_error += abs(row.forecast - actual)
    assert total_abs_error < 0.9 * sum(
        abs(last_units - actual) for _, _, last_units, actual in ground_truth
    )

    train_only_shop = altered(
        "shop_orders",
        lambda orders: orders.filter("orderdate < '2021-09-01'").repartition(3),
    )
    assert to_multiset(
        predictions.forecast_product_demand(spark, train_only_shop)
    ) == to_multiset(rows)


def test_forecast_captures_seasonality_from_prior_years(spark, make_shop):
    monthly_sales = [(2020, 7, 10), (2020, 10, 30), (2021, 7, 20)]
    shop = make_shop(
        shop_orders=[
            {"orderid": n, "orderdate": date(y, m, 1), "status": "Paid"}
            for n, (y, m, _) in enumerate(monthly_sales)
        ],
        orderdetail=[
            (n, 1, None, units) for n, (_, _, units) in enumerate(monthly_sales)
        ]
        + [(2, 1, None, -5), (2, 9, None, 4)],
        products=[(1,), (2,)],
        inventory=[(1, 40), (2, -1)],
    )
    seasonal, unsold = (
        predictions.forecast_product_demand(spark, shop).orderBy("prod_id").collect()
    )
    assert (
        seasonal.last_units == 20
        and seasonal.forecast == pytest.approx(60, abs=2)
        and seasonal.at_risk
    )
    assert tuple(unsold) == (2, 0, 0.0, True)


@pytest.mark.parametrize("bulk_month", [date(2021, 7, 1), date(2019, 10, 1)])
def test_forecast_is_robust_to_bulk_order_outlier(spark, make_shop, bulk_month):
    days = [
        date(year, month, 1) for year in range(2017, 2022) for month in (1, 4, 7, 10)
    ]
    shop = make_shop(
        shop_orders=[
            {"orderid": n, "orderdate": day, "status": "Paid"}
            for n, day in enumerate(days)
        ],
        orderdetail=[
            (n, 1, None, 9000 if day == bulk_month else 50)
            for n, day in enumerate(days)
        ],
        products=[(1,)],
    )
    forecast = predictions.forecast_product_demand(spark, shop).first().forecast
    assert forecast == pytest.approx(50, abs=2)


def test_genre_predictions_outperform_majority_class_on_holdout(
    spark, sample_shop, altered
):
    genres = defaultdict(set)
    for movie, genre in run_sql(
        sample_shop,
        "SELECT movieid, attr_value FROM movie_attributes WHERE kind = 'genre'",
    ).fetchall():
        genres[movie].add(genre)
    years = dict(
        run_sql(
            sample_shop, "SELECT movieid, coalesce(year_text, '') FROM movies"
        ).fetchall()
    )
    holdout = {movie for movie, year in years.items() if year.startswith("201")}
    rows = predictions.predict_missing_genres(spark, sample_shop).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (m, m in holdout) for m in holdout | years.keys() - genres.keys()
    )

    labelled = [row for row in rows if row.movieid in genres]
    accuracy = sum(row.genre in genres[row.movieid] for row in labelled) / len(labelled)
    assert accuracy > 0.4 + sum(
        "Drama" in genres[row.movieid] for row in labelled
    ) / len(labelled)

    train_only_shop = altered(
        "movie_attributes", lambda df: df.filter(~F.col("movieid").isin(holdout))
    )
    assert to_multiset(
        predictions.predict_missing_genres(spark, train_only_shop)
    ) == to_multiset(rows)


def test_predicted_genre_is_null_without_training_labels(spark, make_shop):
    shop = make_shop(
        movies=[(1, None, None), (2, "Tide", "2015")],
        movie_attributes=[(2, "genre", "Drama"), (9, "genre", "War")],
    )
    assert to_multiset(predictions.predict_missing_genres(spark, shop)) == to_multiset(
        [(1, False, None), (2, True, None)]
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.recommend_movies,
        predictions.forecast_product_demand,
        predictions.predict_missing_genres,
    ],
)
def test_models_handle_messy_and_empty_input(spark, messy_shop, empty_shop, job):
    rows = job(spark, messy_shop).collect()
    assert rows and all(value is not None for row in rows for value in row)
    assert job(spark, empty_shop).isEmpty()
