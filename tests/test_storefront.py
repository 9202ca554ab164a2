"""Tests for storefront pages, sessionization, facets and layouts, using hand-computed cases."""

from datetime import date

import pytest

from cinetill.jobs import actors, carts, catalogue, inventory, sales, storefront
from cinetill.sources.store import load_tables
from tests.support import to_multiset, feed, timestamp_at_minute, get_physical_plan


@pytest.mark.parametrize(
    ("job", "option", "column"),
    [
        (sales.purchase_history, "customerids", "customerid"),
        (carts.cart_contents, "customerids", "customerid"),
        (storefront.account_pages, "customerids", "customerid"),
        (catalogue.movie_details, "movieids", "movieid"),
        (inventory.movie_products, "movieids", "movieid"),
        (storefront.movie_pages, "movieids", "movieid"),
    ],
)
def test_key_filter_returns_matching_rows_of_full_report(
    spark, messy_shop, job, option, column
):
    all_rows = job(spark, messy_shop).collect()
    keys = sorted({row[column] for row in all_rows})[:2]
    filtered_df = job(spark, messy_shop, **{option: [*keys, *keys, -77]})
    assert (
        to_multiset(filtered_df)
        == to_multiset(row for row in all_rows if row[column] in keys)
        != to_multiset([])
    )


def test_single_movie_id_filter_is_pushed_down_to_scans(spark, messy_shop):
    assert (
        get_physical_plan(storefront.movie_pages(spark, messy_shop, movieids=3)).count(
            "(movieid,3)"
        )
        >= 2
    )


def test_visits_split_on_gaps_longer_than_30_minutes(spark, make_shop, many_partitions):
    events = [
        (0, "search", 5),
        (30, "add", 6),
        (60, "checkout", None),
        (60, "add", None),
    ]
    events += [(91, "add", None), (92, "search", None), (93, "checkout", None)]
    requests = feed(
        *(
            {"ts": timestamp_at_minute(minute), "kind": kind, "customerid": customer_id}
            for minute, kind, customer_id in events
        ),
        session_id=1,
    )
    assert to_multiset(
        storefront.storefront_visits(spark, make_shop(store_requests=requests * 2))
    ) == to_multiset(
        [
            (1, 1, timestamp_at_minute(0), timestamp_at_minute(60), 4, 6, True, True),
            (
                1,
                2,
                timestamp_at_minute(91),
                timestamp_at_minute(93),
                3,
                None,
                False,
                False,
            ),
        ]
    )


def test_search_and_top_actors_run_on_bridge_tables_alone(spark, sample_shop, out_dir):
    catalogue.catalogue_facets(spark, sample_shop, out_dir)
    assert "movie_attributes" not in load_tables(spark, out_dir)
    for job in (catalogue.search_page, actors.top_actors):
        assert (
            to_multiset(job(spark, out_dir))
            == to_multiset(job(spark, sample_shop))
            != to_multiset([])
        )
