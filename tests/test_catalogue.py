"""Tests for titles, search, actors, related movies and documents."""

import json
from random import Random

import pytest

from cinetill.jobs import actors
from cinetill.operators import catalogue, documents, related, search
from cinetill.plans import overlaps
from cinetill.plans.lineage import materialize
from cinetill.schemas import SCHEMAS
from cinetill.sources.store import load_tables
from cinetill.sql_functions import register_sql_functions
from tests.support import to_multiset, get_broadcast_operators, get_physical_plan

GENRE_SETS_SCHEMA = "movieid bigint, year smallint, genres array<string>"


def test_clean_titles_strips_only_well_formed_trailing_suffix(frame):
    cases = {
        "Tide, The (1998/I)": "Tide, The",
        "Tide (1998) (TV)": "Tide (1998)",
        "Two\nlines  (1998)": "Two\nlines ",
        " (1998)": "",
        "Tide": None,
        "Tide (????)": None,
        "Tide (1998)\n": None,
    }
    cleaned_df = catalogue.clean_titles(frame(SCHEMAS["movies"], enumerate(cases)))
    assert to_multiset(cleaned_df, "movieid", "title") == to_multiset(
        enumerate(cases.values())
    )


def test_year_range_is_split_only_when_year_columns_are_null(frame):
    movies_df = frame(
        "year_text string, start_year smallint, end_year smallint",
        [
            ("1998",),
            ("1998-1990",),
            ("1998-",),
            ("????",),
            ("2001\n",),
            ("1998", 1950, None),
        ],
    )
    assert to_multiset(
        catalogue.split_year_range(movies_df), "start_year", "end_year"
    ) == to_multiset(
        [
            (1998, 1998),
            (1998, 1990),
            (1998, None),
            (None, None),
            (2001, None),
            (1950, None),
        ]
    )


@pytest.mark.parametrize(
    ("text", "genres", "found"),
    [
        ("r_ng", ["Dr%"], [1]),
        ("RING", [], [1, 2]),
        ("ring", ["drama"], []),
        ("g\\", ["War", "Drama"], [2]),
        ("' or '' = '", [], []),
    ],
)
def test_python_and_sql_search_return_same_results(
    spark, make_shop, text, genres, found
):
    snapshot = load_tables(
        spark,
        make_shop(
            movies=[
                (1, "Ring (1990)"),
                (2, "Spring\\Fall"),
                (3, "Ring without genre"),
                (4, None),
            ],
            movie_attributes=[
                (1, "genre", "Drama"),
                (2, "genre", "War"),
                (3, "country", "Drama"),
                (4, "genre", "War"),
            ],
        ),
    )
    register_sql_functions(snapshot)
    sql_df = spark.sql(
        "SELECT * FROM search_movies(:text, :genres)",
        {"text": text, "genres": genres or None},
    )
    python_df = search.search_movies(
        snapshot["movies"], snapshot["movie_attributes"], text, genres
    )
    assert (
        to_multiset(python_df, "movieid")
        == to_multiset(sql_df, "movieid")
        == to_multiset(zip(found))
    )


def test_search_with_many_wildcards_avoids_catastrophic_backtracking(spark, make_shop):
    movies = [(1, "a" * 2000), (2, "a" * 2000 + "b.")]
    genres = [(1, "genre", "War"), (2, "genre", "War")]
    snapshot = load_tables(spark, make_shop(movies=movies, movie_attributes=genres))
    text = "a%" * 30
    register_sql_functions(snapshot)
    sql_df = spark.sql("SELECT * FROM search_movies(:text)", {"text": f"{text}_."})
    python_df = search.search_movies(
        snapshot["movies"], snapshot["movie_attributes"], f"{text}_."
    )
    assert (
        to_multiset(python_df, "movieid")
        == to_multiset(sql_df, "movieid")
        == to_multiset([(2,)])
    )


def test_top_sales_sql_pushes_down_year_filter(spark, messy_shop):
    register_sql_functions(load_tables(spark, messy_shop))
    plan = get_physical_plan(spark.sql("SELECT * FROM top_sales(2020, 2019)"))
    assert (
        "GreaterThanOrEqual(orderdate,2019-01-01), LessThanOrEqual(orderdate,2020-12-31)"
        in plan
    )


def test_top_actors_list_every_debut_film_and_director(spark, make_shop, out_dir):
    # X has two debut films: one with two directors and one with a single director.
    # Y has too few movies, and Z's debut film has no director.
    movies_by_actor = {
        1: [1, 1, 2, 3, 4, 5],
        2: [1, 2, 3, 4],
        3: [0, 1, 2, 3, 4],
        4: [2, 3, 4, 5, 6, 7],
    }
    years = ["1980", "1990", "1990", "1991", "1992", None, "1994", "1995"]
    shop = make_shop(
        people=[(1, "X"), (2, "Y"), (3, "Z"), (4, "W"), (8, "D"), (9, None)],
        movies=[
            (movie_id, f"Film {movie_id}", year) for movie_id, year in enumerate(years)
        ],
        movie_attributes=[
            (movie_id, "genre", genre)
            for movie_id in range(8)
            for genre in ("Drama", "")
        ],
        credits=[
            (movie_id, actor_id, "actor")
            for actor_id, movie_ids in movies_by_actor.items()
            for movie_id in movie_ids
        ]
        + [(1, 8, "director"), (1, 9, "director"), (2, 8, "director")],
    )
    report_df = actors.top_actors(spark, shop, genre="Drama").select(
        "actor", "num", "debut", "film"
    )
    assert report_df.collect() == [
        ("W", 6, 1990, "Film 2"),
        *[("X", 5, 1990, "Film 1")] * 2,
        ("X", 5, 1990, "Film 2"),
    ]

    page_df = actors.top_actors_page(spark, shop, out_dir, n=3)
    assert json.loads(page_df.filter("place = 3").first().payload) == {
        "actor": "X",
        "director": None,
        "film": "Film 1",
        "year": "1990",
        "movieid": 1,
        "num": 5,
        "debut": 1990,
    }
    stored_df = load_tables(spark, out_dir)["top_actor_pages"]
    assert to_multiset(stored_df, "genre", "place", "movieid") == to_multiset(
        page_df, "genre", "place", "movieid"
    )
    assert stored_df.select("genre_folder").distinct().count() == 2


def test_full_genre_match_is_asymmetric_and_half_overlap_counts_as_related(frame):
    movies_df = frame(
        GENRE_SETS_SCHEMA,
        [
            (1, 2000, ["a", "b"]),
            (2, 2001, ["a", "b", "c"]),
            (3, None, ["a"]),
            (4, 2003, []),
        ],
    )
    related_df = related.with_related_lists(movies_df, "year")
    assert to_multiset(
        related_df, "movieid", "most_related_movies.year", "related_movies.year"
    ) == to_multiset(
        [(1, [2001], [None]), (2, [], [2000]), (3, [2001, 2000], []), (4, [], [])]
    )


def compare_all_pairs(movies: list[tuple], k: int) -> tuple[list[tuple], list[tuple]]:
    genre_sets = {movie_id: set(genres) for movie_id, _, genres in movies}
    full_matches, partial_matches = [], []
    for movie_id, genres in genre_sets.items():
        candidates = sorted(
            (-len(genres & genre_sets[other_id]), year is None, -(year or 0), other_id)
            for other_id, year, _ in movies
            if other_id != movie_id and genres & genre_sets[other_id]
        )
        top_full = [c for c in candidates if -c[0] == len(genres)][:k]
        top_partial = [c for c in candidates if len(genres) / 2 <= -c[0] < len(genres)][
            :k
        ]
        top_partial.sort(key=lambda c: c[1:])
        full_matches += [(movie_id, rank, c[3]) for rank, c in enumerate(top_full, 1)]
        partial_matches += [
            (movie_id, rank, c[3], -c[0]) for rank, c in enumerate(top_partial, 1)
        ]
    return full_matches, partial_matches


@pytest.mark.parametrize("usual_sizes", [[0, 1, 2, 2, 3, 4], range(1, 20)])
def test_related_movies_match_brute_force_including_wide_genre_sets(
    frame, many_partitions, usual_sizes
):
    rng = Random(1)
    sizes = [*rng.choices(usual_sizes, k=150), 8, 9, 9, 12, 40]
    movies = [
        (
            movie_id,
            rng.choice([None, 0, 1998, 1999, 2000]),
            sorted(map(str, rng.sample(range(size + 3), size))),
        )
        for movie_id, size in enumerate(sizes)
    ]
    full_matches, partial_matches = compare_all_pairs(movies, k=3)
    movies_df = frame(GENRE_SETS_SCHEMA, movies)
    assert to_multiset(
        related.most_related_movies(movies_df, k=3).drop("related_year")
    ) == to_multiset(full_matches)
    assert to_multiset(
        related.related_movies(movies_df, k=3).drop("related_year")
    ) == to_multiset(partial_matches)


def test_candidate_pairs_grow_at_most_linearly_for_wide_sets_with_small_vocabulary(
    frame, monkeypatch
):
    def with_pair_counting(generate_pairs):
        def wrapper(*args):
            pairs_df = materialize(generate_pairs(*args))
            candidate_counts[-1] += pairs_df.count()
            return pairs_df

        return wrapper

    for name in ("meet_by_subset", "wide_candidates"):
        monkeypatch.setattr(overlaps, name, with_pair_counting(getattr(overlaps, name)))
    rng, candidate_counts = Random(2), []
    for movie_count in (500, 1000):
        candidate_counts.append(0)
        genre_sets = (
            sorted(rng.sample("abcdefghijklmnopqrstuvwxy", 10))
            for _ in range(movie_count)
        )
        movies = [
            (movie_id, rng.randrange(1990, 2000), genres)
            for movie_id, genres in enumerate(genre_sets)
        ]
        related_df = related.related_movies(frame(GENRE_SETS_SCHEMA, movies)).drop(
            "related_year"
        )
        assert to_multiset(related_df) == to_multiset(
            compare_all_pairs(movies, k=10)[1]
        )
    assert (
        candidate_counts[1] <= 2 * candidate_counts[0]
        and candidate_counts[1] < 1000 * 100
    )


def test_wide_genre_sets_are_not_joined_on_genres_common_to_all(frame):
    common_genres = ["Action", "Comedy", "Drama", "War"]
    rows = [
        (set_id, [*common_genres, *(f"tag {set_id} {n}" for n in range(6))])
        for set_id in range(2000)
    ]
    genre_sets_df = frame("set_id bigint, genres array<string>", rows)
    postings_df = overlaps.build_rare_genre_postings(
        genre_sets_df, lambda overlap, set_size: 2 * overlap >= set_size
    )
    candidates_df = overlaps.wide_candidates(
        postings_df.selectExpr("*", "true as wide")
    )
    assert to_multiset(candidates_df) == to_multiset(
        (set_id, set_id) for set_id in range(2000)
    )


def test_actor_filter_requires_all_names_and_matches_nothing_when_empty(frame):
    docs_df = frame(
        "id int, actors array<string>", [(1, ["A", "A", "B"]), (2, ["A"]), (3, [])]
    )
    assert to_multiset(
        documents.docs_with_all_actors(docs_df, ["B", "A"]), "id"
    ) == to_multiset([(1,)])
    assert documents.docs_with_all_actors(docs_df, []).isEmpty()


def test_json_column_preserves_null_fields(frame):
    json_df = documents.with_json_column(frame("a int, b string", [(1, None)]))
    assert json_df.first().json == '{"a":1,"b":null}'


def test_genre_sets_are_not_broadcast(spark, sample_shop):
    movies_df, attributes_df = load_tables(spark, sample_shop).read(
        "movies", "movie_attributes"
    )
    assert not get_broadcast_operators(
        movies_df.join(catalogue.build_genre_sets(attributes_df), "movieid")
    )
