"""Tests for reports on a small shop dataset, with hand-computed expected rows."""

from datetime import date

import pytest

from cinetill.jobs import all_jobs
from tests.support import to_multiset, feed, write_shop

DAY = date(2020, 5, 1)
LONG_NAME = "é" * 33

SHOP_TABLES = {
    "customers": [
        {
            "customerid": 1,
            "username": "ana",
            "email": "a@b.c",
            "balance": 900,
            "loyalty": 1,
        },
        {"customerid": 2, "username": "ana", "city": "", "balance": 0, "loyalty": 0},
        {"customerid": 3, "city": "Lugo", "balance": 0, "loyalty": 0},
    ],
    "movies": [
        (1, "Tide", "1998"),
        (2, None, "1998-2000"),
        (3, "Fog", "c. 1999"),
        (4, "Ice", "1998"),
    ],
    "people": [(1, "Zed"), (2, "Abe"), (3, None)],
    "credits": [
        *((1, person_id, "director") for person_id in (1, 1, 2, 3)),
        *((1, 9, "actor", role) for role in ("Cook", "cook", None)),
        *((2, 1, "actor", "Cook") for _ in range(2)),
    ],
    "movie_attributes": [
        (1, "genre", "War"),
        (1, "genre", "Drama"),
        (2, "genre", "War"),
        *((movie_id, "country", "UK") for movie_id in (1, 2, 3, 4, 99)),
        (4, "language", LONG_NAME),
        (4, "language", LONG_NAME[1:]),
    ],
    "products": [
        (10, 1, "2.50", "DVD"),
        (20, 2, None, None),
        (30, 99, "1.00"),
        (40, 1, "4.00"),
    ],
    "inventory": [(10, 3), (20, None), (30, -1)],
    "shop_orders": [
        (1, DAY, 1, "5.00", "10.00", "5.50", None),
        (2, None, 1, None, None, None, None),
        (3, None, 7, "0.10", "15.00", "0.00", None),
        (4, DAY, 2, "0.10", "15.00", "0.12", "Paid"),
    ],
    "orderdetail": [
        *[(1, 10, "2.00", 1)] * 2,
        (1, 20, None, -1),
        (1, 30, "1.00", 1),
        (1, 40, "0.05", 1),
        (2, 10, None, 2),
        (4, 10, "0.10", 3),
        (4, 40, None, -1),
        (4, 20, None, 2),
    ],
    "store_requests": feed(
        *(
            {"kind": "login", "customerid": customer_id}
            for customer_id in (1, 1, 7, None)
        ),
        *(
            {"kind": "add", "prod_id": product_id}
            for product_id in (20, 20, 30, 40, 50)
        ),
        session_id=1,
    ),
    "account_events": feed(
        {"kind": "signup", "username": "ana"},
        {"kind": "signup"},
        {"kind": "promo", "customerid": 2, "promo": 10},
    ),
    "order_changes": feed(
        {"kind": "update", "prod_id": 10, "new_price": "7.00", "new_quantity": 3},
        {"kind": "update", "prod_id": 10, "new_price": "9.00", "new_quantity": 4},
        {"kind": "delete", "prod_id": 30},
        {"kind": "delete"},
        {"kind": "insert", "prod_id": 50},
        orderid=1,
    ),
}

EXPECTED = {
    "cart_contents": [
        *[(1, 1, 10, "Tide", 1, "2.00", "2.50", "DVD", 3)] * 2,
        (1, 1, 20, None, -1, None, None, None, None),
    ],
    "cart_summary": [(1, 1, DAY, 2, 1, "5.50"), (7, 3, None, 0, 0, "0.00")],
    "customer_profiles": [
        ("id", 1, None, "a@b.c", None, "ana", 900, 1),
        ("username", 1, None, "a@b.c", None, "ana", 900, 1),
        ("username", 2, None, None, None, "ana", 0, 0),
    ],
    "product_lookup": [
        (20, None, None, None, None, True),
        (30, None, "1.00", None, -1, False),
        (40, "Tide", "4.00", None, None, False),
    ],
    "oversold_products": [(10, 2, 4, 3, 1), (30, 1, 1, -1, 2)],
    "reconcile_order_totals": [
        (1, "5.05", "5.56", "-0.05", "-0.06", 1),
        (3, "0.00", "0.00", "0.10", "0.00", 0),
    ],
    "constraint_violations": [
        ("line_key", "1|10", 2),
        ("actor_key", "9|1", 3),
        ("actor_key", "1|2", 2),
        ("username_key", "ana", 2),
        ("username_null", "3", 1),
        ("value_length", f"language|{LONG_NAME}", 1),
    ],
    "genre_best_sellers": [
        (2020, "War", 1, "Tide", 2, 4, 0.5),
        (2020, "War", 2, None, 2, 4, 0.5),
        (2020, "Drama", 1, "Tide", 2, 2, 1.0),
    ],
    "latest_movies": [
        ("UK", 1, 2, None, "1998-2000"),
        ("UK", 2, 1, "Tide", "1998"),
        ("UK", 3, 4, "Ice", "1998"),
    ],
    "catalogue_pages": [
        (1, 1, 1, "Tide", ["Drama", "War"], ["Abe", "Zed"]),
        (2, 1, 2, None, ["War"], []),
        (3, 1, 3, "Fog", [], []),
        (4, 1, 4, "Ice", [], []),
    ],
    "conflicting_roles": [(9, 1, 2)],
    "movie_pages": [
        (1, "Tide", "1998", ["Drama", "War"], ["Abe", "Zed"], [(10, "DVD", "2.50", 3)]),
        (2, None, "1998-2000", ["War"], [], [(20, None, None, None)]),
    ],
    "account_pages": [(1, 900, 1, 1, "5.50", 1, 0, "0.00", 0, None)],
    "audit_legacy_rules": [
        ("debit", 1, "350.00", "345.00"),
        ("promo", 4, "0.10", "-31.50"),
        ("guest_price", 10, "2.50", "2.00"),
    ],
    "merge_line_changes": [
        (1, 10, "7.00", 3, 1),
        (1, 50, None, None, 5),
        *(
            (*line, None)
            for line in SHOP_TABLES["orderdetail"]
            if line[:2] not in [(1, 10), (1, 30)]
        ),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("worked"), **SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, shop, name):
    assert to_multiset(all_jobs()[name](spark, shop)) == to_multiset(EXPECTED[name])


def test_column_profile(spark, shop):
    assert to_multiset(all_jobs()["column_profile"](spark, shop)) > to_multiset(
        [
            ("customers", "city", 3, 1, 2),
            ("customers", "zip", 3, 3, 0),
            ("shop_orders", "netamount", 4, 1, 2),
            ("orderdetail", "quantity", 9, 0, 4),
        ]
    )


def test_percentiles_preserve_decimal_precision(spark, make_shop):
    shop_dir = make_shop(
        shop_orders=[{"orderid": 1, "totalamount": "1234567890123456.78"}]
    )
    amounts = to_multiset(
        all_jobs()["approx_order_histograms"](spark, shop_dir), "amount"
    )
    assert amounts == {("1234567890123456.78",): 99}
