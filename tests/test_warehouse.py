"""Tests for the sales mart and order status history, using hand-computed cases."""

import re
from datetime import date, datetime
from itertools import groupby
from random import Random

from cinetill.jobs import warehouse
from cinetill.operators import mart
from cinetill.sources.store import load_tables
from tests.support import (
    to_multiset,
    feed,
    timestamp_at_minute,
    get_physical_plan,
    settings,
)


def test_sale_counts_in_each_genre_but_once_in_grand_total(spark, make_shop, out_dir):
    shop_dir = make_shop(
        customers=[{"customerid": 1, "country": "Peru"}],
        shop_orders=[
            {
                "orderid": order_id,
                "orderdate": date(2016, month, 1),
                "customerid": customer_id,
                "status": status,
            }
            for order_id, month, customer_id, status in [
                (1, 4, 1, "Paid"),
                (2, 5, 1, ""),
                (3, 5, None, "Paid"),
            ]
        ]
        + [(4, date(2016, 5, 1), 1)],
        orderdetail=[
            (1, 7, "2.00", 2),
            (1, 7, None, 1),
            (2, 7, "1.00", 1),
            (3, 8, None, 1),
        ]
        + [(2, 7, "9.00", 0), (4, 7, "9.00", 1)],
        products=[(7, 1)],
        movie_attributes=[(1, "genre", "Drama"), (1, "genre", "War")],
    )
    for _ in range(2):
        warehouse.build_sales_mart(spark, shop_dir, out_dir)
    assert load_tables(spark, out_dir)["mart_sales"].count() == 4

    measures = [
        "line_count",
        "unpriced_lines",
        "units",
        "revenue",
        "order_count",
        "buyers",
    ]
    grand_total_df, country_genre_df = (
        warehouse.sales_summary(spark, out_dir, grain=grain) for grain in ("---", "-cg")
    )
    assert to_multiset(grand_total_df, *measures) == to_multiset(
        [(4, 2, 5, "3.00", 3, 1)]
    )
    assert to_multiset(country_genre_df, "country", "genre", *measures) == to_multiset(
        [
            ("Peru", "Drama", 3, 1, 4, "3.00", 2, 1),
            ("Peru", "War", 3, 1, 4, "3.00", 2, 1),
            (None, None, 1, 1, 1, "0.00", 1, 0),
        ]
    )
    assert any(
        "PartitionFilters" in line and "-cg" in line
        for line in get_physical_plan(country_genre_df).split("\n")
    )


def test_orders_and_buyers_are_not_shuffled_once_per_genre(frame):
    sales_df = frame(
        "orderid long, customerid long, order_month string, country string, "
        "genres array<string>, quantity int, price decimal(18,2)",
        [
            (1, 1, "201604", None, genres, 1)
            for genres in (["Drama", "War"], ["War"], [])
        ]
        + [(2, 1, "201605", None, ["War"], 1)],
    )
    cube_df = mart.build_sales_cube(sales_df)
    shuffle_keys = re.findall(r"hashpartitioning\(.*", get_physical_plan(cube_df))
    assert not [
        keys for keys in shuffle_keys if "customerid" in keys and "genre" in keys
    ]
    by_genre = to_multiset(
        cube_df.filter("grain = '--g'"), "genre", "line_count", "order_count", "buyers"
    )
    assert by_genre == to_multiset(
        [("Drama", 1, 1, 1), ("War", 3, 2, 1), (None, 1, 1, 1)]
    )


def test_status_intervals_ignore_duplicates_and_dst_transitions(
    spark, make_shop, out_dir
):
    # Daylight saving time starts in Europe/Madrid between these two timestamps.
    paid_at = datetime(2021, 3, 28, 1, 59, 59, 900_000)
    shipped_at = datetime(2021, 3, 28, 2, 30)
    status_updates = [
        (paid_at, None),
        (paid_at, "Paid"),
        (shipped_at, "Paid"),
        (shipped_at, None),
        (shipped_at, "Shipped"),
    ]
    changes = feed(
        *({"ts": ts, "new_status": status} for ts, status in status_updates),
        kind="status",
        orderid=1,
    )
    shop_dir = make_shop(
        shop_orders=[(1,), {"orderid": 2, "status": "Paid"}],
        order_changes=changes[::-1] * 2,
    )
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        assert to_multiset(
            warehouse.order_status_history(spark, shop_dir, out_dir)
        ) == to_multiset(
            [
                (1, 1, None, None, paid_at, None),
                (1, 2, "Paid", paid_at, shipped_at, 1800),
                (1, 3, None, shipped_at, shipped_at, 0),
                (1, 4, "Shipped", shipped_at, None, None),
                (2, 1, "Paid", None, None, None),
            ]
        )
    for as_of, expected_counts in [
        (datetime.min, {None: 1, "Paid": 1}),
        (paid_at, {"Paid": 2}),
        (shipped_at, {"Paid": 1, "Shipped": 1}),
        (datetime.max, {"Paid": 1, "Shipped": 1}),
    ]:
        assert (
            dict(warehouse.status_counts_at(spark, out_dir, moment=as_of).collect())
            == expected_counts
        )


def test_status_intervals_for_hot_key_span_partitions(
    spark, make_shop, many_partitions
):
    statuses = [None, *Random(3).choices([None, "Paid", "Paid", "Paid"], k=400)]
    changes = feed(
        *({"new_status": status} for status in statuses[1:]), kind="status", orderid=1
    )
    shop_dir = make_shop(shop_orders=[(1,)], order_changes=changes)
    history_df = warehouse.order_status_history(spark, shop_dir)
    interval_starts = [
        next(group)
        for _, group in groupby(enumerate(statuses), lambda change: change[1])
    ]
    assert to_multiset(history_df, "spell_no", "status", "valid_from") == to_multiset(
        (interval_no, status, timestamp_at_minute(minute) if minute else None)
        for interval_no, (minute, status) in enumerate(interval_starts, 1)
    )
