"""A pure SQL report built on the project's SQL functions."""

from pyspark.sql import DataFrame, SparkSession

from cinetill.sources.store import load_tables
from cinetill.sql_functions import register_sql_functions

MOVIE_STATS_SQL = """
    WITH wins AS (
        SELECT movieid, count(*) AS years_won FROM top_sales(:year1, :year2) GROUP BY movieid
    ), debuts AS (
        SELECT movieid, count(DISTINCT actorid) AS debut_actors
        FROM top_actors(:genre) GROUP BY movieid
    )
    SELECT movieid, movietitle, nvl(years_won, 0) AS years_won, nvl(debut_actors, 0) AS debut_actors
    FROM search_movies(:text) LEFT JOIN wins USING (movieid) LEFT JOIN debuts USING (movieid)
"""


def sql_table_functions(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "A",
    genre: str = "Drama",
    year1: int = 2014,
    year2: int = 2021,
) -> DataFrame:
    """Count each matching movie's years as the best seller and the top actors who debuted in it."""
    register_sql_functions(load_tables(spark, data_dir))
    return spark.sql(
        MOVIE_STATS_SQL, {"text": text, "genre": genre, "year1": year1, "year2": year2}
    )
