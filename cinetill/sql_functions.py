"""The shop's reports as parameterized SQL functions whose results can be joined like tables."""

from cinetill.functions.dates import MONTH_KEY_FORMAT
from cinetill.functions.patterns import matches_pattern_sql
from cinetill.operators.actors import top_actors
from cinetill.operators.catalogue import build_genre_sets
from cinetill.operators.dimensions import movie_attributes
from cinetill.operators.sales import filter_placed_orders
from cinetill.plans.joins import lookup_join
from cinetill.sources.store import Snapshot

# Each function filters views defined by the library's operators. Spark inlines the call and pushes
# the predicate down, so only the rows matching the arguments are computed.
FUNCTIONS = (
    """top_sales(year1 INT, year2 INT)
    RETURNS TABLE (year INT, movieid BIGINT, film STRING, sales BIGINT)
    COMMENT 'The best-selling movies of each year between two years, ties included'
    RETURN SELECT year, movieid, film, sales FROM (
        SELECT year, movieid, movietitle AS film, sales,
               rank() OVER (PARTITION BY year ORDER BY sales DESC) AS place
        FROM (SELECT year(orderdate) AS year, movieid, sum(quantity) AS sales
              FROM cinetill_ordered_movies
              WHERE orderdate BETWEEN make_date(least(year1, year2), 1, 1)
                                  AND make_date(greatest(year1, year2), 12, 31)
              GROUP BY 1, 2)
        JOIN cinetill_titles USING (movieid)
    ) WHERE place = 1""",
    """top_actors(of_genre STRING)
    RETURNS TABLE (actorid BIGINT, actor STRING, num BIGINT, debut INT, movieid BIGINT,
                   film STRING, directorid BIGINT, director STRING)
    COMMENT 'The regular actors of a genre, with their debut films and who directed those'
    RETURN SELECT actorid, actor, num, debut, movieid, film, directorid, director
           FROM cinetill_top_actors WHERE genre = of_genre""",
    f"""search_movies(text STRING, genre_patterns ARRAY<STRING> DEFAULT NULL)
    RETURNS TABLE (movieid BIGINT, movietitle STRING)
    COMMENT 'The movies with a text in their title and a genre that fits a pattern, or any genre'
    RETURN SELECT movieid, movietitle FROM cinetill_searchable_movies
           WHERE {matches_pattern_sql("lower(movietitle)", "'%' || lower(nvl(text, '')) || '%'")}
             AND (nvl(array_size(genre_patterns), 0) = 0
                  OR exists(genres, g -> exists(genre_patterns, p -> {matches_pattern_sql("g", "p")})))""",
    f"""year_month(day DATE) RETURNS STRING
    COMMENT 'The month of a date as YYYYMM'
    RETURN date_format(day, '{MONTH_KEY_FORMAT}')""",
)


def register_sql_functions(shop: Snapshot) -> None:
    """Register ``top_sales``, ``top_actors``, ``search_movies`` and ``year_month`` in the session."""
    movies = shop["movies"]
    attributes = movie_attributes(shop)
    order_lines = shop["orderdetail"].filter("quantity is not null")
    placed_order_lines = lookup_join(
        order_lines, filter_placed_orders(shop["shop_orders"]), "orderid"
    )
    products = shop["products"].select("prod_id", "movieid")
    views = {
        "cinetill_ordered_movies": lookup_join(placed_order_lines, products, "prod_id"),
        "cinetill_titles": movies.select("movieid", "movietitle"),
        "cinetill_top_actors": top_actors(
            shop["credits"], shop["people"], movies, attributes
        ),
        "cinetill_searchable_movies": movies.join(
            build_genre_sets(attributes), "movieid"
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for definition in FUNCTIONS:
        shop.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
