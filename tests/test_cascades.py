"""Tests for cascading deletes to bridge and derived tables, with hand-computed expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cinetill.jobs import (
    accounts,
    catalogue,
    deletion,
    migration,
    quality,
)
from cinetill.operators.deletion import cascade_delete
from cinetill.schemas import BRIDGE_KEYS, REPLAY_LOG
from cinetill.sources.store import load_tables
from tests.support import to_multiset


@pytest.fixture
def films(make_shop) -> str:
    """Build a shop: movie 1 is from the 1940s, 2 has only the Short genre, and 9 does not exist."""
    genres = [
        (1, "Drama"),
        (1, "Short"),
        (2, "Short"),
        (3, "Short"),
        (3, "War"),
        (9, "War"),
    ]
    return make_shop(
        movies=[(1, "Old", "1949"), (2, "Brief", "1998"), (3, "Both", None)],
        movie_attributes=[(movie_id, "genre", genre) for movie_id, genre in genres]
        + [(1, "language", "Latin"), (2, "country", "UK"), (2, "country", "uk")],
    )


def test_pruning_preserves_ids_reports_unlinked_movies_and_stores_orphans(
    spark, films, out_dir
):
    assert to_multiset(
        deletion.prune_normalized_catalogue(spark, films, out_dir)
    ) == to_multiset(
        [
            ("genre", "Drama", True, 1, 0, 0, 0),
            ("genre", "Short", False, 3, 0, 0, 1),
            ("genre", "War", True, 2, 2, 1, 0),
            ("language", "Latin", True, 1, 0, 0, 0),
            ("country", "UK", False, 1, 0, 0, 0),
            ("country", "uk", True, 1, 1, 0, 0),
        ]
    )
    rerun_df = deletion.prune_normalized_catalogue(spark, out_dir, out_dir)
    assert rerun_df.filter("not kept or links_before != links_after").isEmpty()
    snapshot = load_tables(spark, out_dir)
    assert "movie_attributes" not in snapshot
    assert to_multiset(snapshot["genres"]) == to_multiset([(1, "Drama"), (3, "War")])
    assert to_multiset(snapshot["orphans_genremovies_movieid"]) == to_multiset(
        [(9, 3, "unknown_movieid")]
    )
    assert all(f"orphans_{key.child}_{key.column}" in snapshot for key in BRIDGE_KEYS)
    facets_df = catalogue.catalogue_facets(spark, out_dir, out_dir)
    assert to_multiset(facets_df, "attr_value", "movie_count") == to_multiset(
        [("War", 1), ("uk", 1)]
    )


def test_catalogue_delete_publishes_tables_atomically(spark, films, out_dir, stopped):
    migration.normalize_attributes(spark, films, out_dir)
    with stopped():
        deletion.delete_from_catalogue(spark, out_dir, movieids=[3], genres=["Drama"])
    assert load_tables(spark, out_dir)["genremovies"].count() == 6
    missing_df = deletion.delete_from_catalogue(
        spark, out_dir, movieids=[3, 9], genres=["Drama"]
    )
    assert to_multiset(missing_df) == to_multiset([("genremovies.movieid", 9, 1)])
    assert to_multiset(load_tables(spark, out_dir)["genremovies"]) == to_multiset(
        [(1, 2), (2, 2), (9, 3)]
    )


def test_catalogue_delete_cascades_to_raw_and_normalized_attributes(
    spark, films, out_dir
):
    migration.normalize_attributes(spark, films, out_dir)
    deletion.cascade_delete_catalogue(spark, films, out_dir)
    snapshot = load_tables(spark, out_dir)
    assert (
        to_multiset(snapshot["genremovies"]) == to_multiset([(3, 3), (9, 3)])
        and snapshot["languagemovies"].isEmpty()
    )
    assert snapshot["movie_attributes"].count() == 4 and snapshot["genres"].count() == 2

    snapshot.publish({"countries": snapshot["countries"].filter("country = 'UK'")})
    assert dict(quality.orphan_rows(spark, out_dir).drop("row_count").collect()) == {
        "movie_attributes.movieid": 9,
        "genremovies.movieid": 9,
        "countrymovies.countryid": 2,
    }


def test_cascade_delete_preserves_event_feeds_reorders_and_replay_log_rows(frame):
    tables = {
        "movies": frame("movieid bigint", [(1,), (2,)]),
        "customers": frame("customerid bigint", [(1,)]),
        "account_events": frame("event_id bigint, customerid bigint", [(1, 1)]),
        "ratings": frame(
            "movieid bigint, customerid bigint", [(1, 5), (2, 1), (2, None)]
        ),
        "reorders": frame("prod_id bigint, movieid bigint", [(7, 1)]),
        REPLAY_LOG: frame("event_id bigint, customerid bigint", [(1, 1), (2, 5)]),
    }
    targets = {"movies": F.col("movieid") == 1, "customers": tables["account_events"]}
    updated_tables = cascade_delete(tables, targets).kept
    assert updated_tables.keys() == {"movies", "customers", "ratings", REPLAY_LOG}
    assert to_multiset(updated_tables["ratings"]) == to_multiset([(2, None)])
    assert to_multiset(updated_tables[REPLAY_LOG]) == to_multiset([(1, None), (2, 5)])
