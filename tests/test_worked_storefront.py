"""Tests for checkouts, documents and accounts on a small dataset, with hand-computed expected rows.

All accounts and card numbers are synthetic test data.
"""

import pytest

from cinetill.jobs import all_jobs
from tests.support import to_multiset, feed, timestamp_at_minute, write_shop

PERSON_NAMES = ["Drovenix, Talbrin", "Quolathar, Ysmerra"]
ACCOUNT_COLUMNS = (
    "customerid",
    "username",
    "email",
    "creditcard",
    "balance",
    "loyalty",
)

SHOP_TABLES = {
    "customers": [
        dict(zip(ACCOUNT_COLUMNS, values))
        for values in [
            (1, "ana", "Ana@b.c", "11", 250, 249),
            (2, "Ben", "ana@b.c", "22", 900, 0),
            (3, None, "É@b.c", "22", 900, 0),
            (4, "dee", "é@b.c", "00", 900, 0),
            (5, "eve", "11", "00", 900, 0),
        ]
    ],
    "account_events": feed(
        *({"username": username} for username in ("ana", "ana", "ben", None)),
        kind="signup",
    ),
    "shop_orders": [
        (1, None, 1, None, None, "9.00", "Paid"),
        (2, None, 1, None, None, "2.50"),
        (3, None, 1, None, None, "0.10"),
        (4, None, 2, None, None, "1.00"),
        (5, None, 3),
        (6, None, 99, None, None, "1.00"),
    ],
    "orderdetail": [
        (2, 10, None, 9),
        (4, 10, None, 0),
        (4, 30, None, 1),
        (5, 10, None, 1),
    ],
    "products": [(10, 1, "2.50", "DVD"), (20, 1, "4.00", "Box"), (30, 99, None, "VHS")],
    "inventory": [(10, 0), (20, 5, 0, timestamp_at_minute(0))],
    "store_requests": feed(
        {"kind": "checkout", "customerid": 1, "pay_method": "USE_POINTS"},
        {"kind": "checkout", "customerid": 1, "pay_method": "use_points"},
        *(
            {"kind": "checkout", "customerid": customer_id}
            for customer_id in (2, 3, 4, 99)
        ),
        *({"kind": "add", "prod_id": product_id} for product_id in (10, 10, 20, 30)),
        session_id=7,
    ),
    "movies": [
        (1, "Tide, The (1998)", "1998"),
        (2, "Fog (1994/I)", "1994-1996"),
        (3, "Ice", "1999"),
        (4, "Undated (1998)", "c. 1998"),
        (5, "Abroad (2005)", "2005"),
    ],
    "movie_attributes": [
        *((movie_id, "country", "UK") for movie_id in (1, 2, 3, 4)),
        *((movie_id, "genre", "Sci-Fi") for movie_id in (1, 2, 3)),
        *((movie_id, "genre", "Drama") for movie_id in (1, 5)),
    ],
    "people": [(1, PERSON_NAMES[1]), (2, PERSON_NAMES[0]), (3, None)],
    "credits": [
        *((1, person_id, "actor") for person_id in (1, 1, 3)),
        (1, 2, "director"),
        *((4, person_id, "actor") for person_id in (1, 2)),
    ],
}

TIDE = ("Tide, The", 1998)
FOG = ("Fog", 1994)
ICE = (None, 1999)
ABROAD = ("Abroad", 2005)
TIDE_LISTS = (["Drama", "Sci-Fi"], [PERSON_NAMES[0]], [PERSON_NAMES[1]] * 2)

EXPECTED = {
    "authorize_checkouts": [
        (1, 2, True, None, 250, 0),
        (2, 2, False, "no_funds", 250, -1),
        (3, 4, False, "empty", 100, 800),
        (4, 5, False, "no_funds", None, None),
        (5, None, False, "no_cart", None, None),
        (6, None, False, "no_cart", None, None),
    ],
    "linked_accounts": [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    "taken_usernames": [("ana",)],
    "guest_cart_contents": [
        (7, 10, "Tide, The (1998)", "DVD", "2.50", 0, 2, "5.00"),
        (7, 30, None, "VHS", None, None, 1, "0.00"),
    ],
    "export_movie_documents": [
        (1, *TIDE, *TIDE_LISTS, [], [ICE, FOG]),
        (2, *FOG, ["Sci-Fi"], [], [], [ICE, TIDE], []),
        (3, *ICE, ["Sci-Fi"], [], [], [TIDE, FOG], []),
    ],
    "movie_documents": [
        (1, *TIDE, *TIDE_LISTS, [], [ABROAD, ICE, FOG]),
        (2, *FOG, ["Sci-Fi"], [], [], [ICE, TIDE], []),
        (3, *ICE, ["Sci-Fi"], [], [], [TIDE, FOG], []),
        (4, "Undated", None, [], [], PERSON_NAMES, [], []),
        (5, *ABROAD, ["Drama"], [], [], [TIDE], []),
    ],
    "query_movie_documents": [
        ("sci_fi", 1, *TIDE, ["Drama", "Sci-Fi"], [PERSON_NAMES[1]] * 2),
        ("sci_fi", 2, *FOG, ["Sci-Fi"], []),
        ("drama_the", 1, *TIDE, ["Drama", "Sci-Fi"], [PERSON_NAMES[1]] * 2),
        ("duo", 4, "Undated", None, [], PERSON_NAMES),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("worked"), **SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, shop, name):
    assert to_multiset(all_jobs()[name](spark, shop)) == to_multiset(EXPECTED[name])
