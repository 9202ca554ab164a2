"""Example-based tests for the sales reports."""

from datetime import date

import pytest

from cinetill.jobs import sales
from cinetill.operators.cities import summarize_city_activity
from cinetill.sources.store import load_tables
from cinetill.sql_functions import register_sql_functions
from tests.support import to_multiset, get_physical_plan


@pytest.fixture
def shop(make_shop) -> str:
    """Create a shop where, in 2020, A sells 2 + 3 in two editions, B sells 5 and C has 9 in a cart."""
    return make_shop(
        customers=[
            {"customerid": 1, "city": "oslo"},
            {"customerid": 2, "city": "oslo"},
        ],
        movies=[(1, "A"), (2, "B"), (3, "C")],
        products=[(10, 1, "1.00"), (11, 1, "2.00"), (20, 2, None), (30, 3, "3.00")],
        shop_orders=[
            (1, date(2020, 1, 1), 1, None, None, "9.99", "Paid"),
            (2, date(2020, 12, 31), 1, None, None, None, None),
            (3, date(2019, 12, 31), 1, None, None, None, "Shipped"),
            (4, None, 1, None, None, None, "Shipped"),
        ],
        orderdetail=[
            (1, 11, None, 3),
            (1, 10, None, 2),
            (1, 20, None, 5),
            (2, 30, None, 9),
            (3, 30, None, 7),
        ],
    )


def test_top_sales_keeps_ties_and_sorts_by_sales_descending(spark, shop):
    report = sales.top_sales(spark, shop, year1=2021, year2=2019).collect()
    assert report == [(2019, 3, "C", 7), (2020, 1, "A", 5), (2020, 2, "B", 5)]


def test_purchase_history_is_newest_first_and_uses_list_prices(spark, shop):
    assert to_multiset(
        sales.purchase_history(spark, shop), "place", "orderid", "order_lines"
    ) == to_multiset(
        [
            (1, 1, [(10, "A", 2, "2.00"), (11, "A", 3, "6.00"), (20, "B", 5, None)]),
            (2, 3, [(30, "C", 7, "21.00")]),
            (3, 4, []),
        ]
    )


def test_requested_city_without_customers_has_zero_counts(spark, shop):
    tables = load_tables(spark, shop).read("customers", "shop_orders", "orderdetail")
    assert to_multiset(
        summarize_city_activity(*tables, ["oslo", "Oslo"])
    ) == to_multiset([("oslo", 2, 4, 5), ("Oslo", 0, 0, 0)])


def test_registers_top_sales_and_year_month_sql_functions(spark, shop):
    register_sql_functions(load_tables(spark, shop))
    assert to_multiset(
        spark.sql("SELECT film FROM top_sales(2025, 2020)")
    ) == to_multiset(zip("AB"))
    assert spark.sql("SELECT year_month(DATE '2019-12-31')").first()[0] == "201912"


def test_filters_are_pushed_down_and_unused_columns_are_pruned(spark, shop):
    top_sales_plan = get_physical_plan(sales.top_sales(spark, shop))
    cities_plan = get_physical_plan(sales.distinct_cities(spark, shop))
    assert (
        "GreaterThanOrEqual(orderdate,2014-01-01)" in top_sales_plan
        and "catalogue" not in top_sales_plan
    )
    assert (
        "LessThanOrEqual(orderdate,2016-04-30)" in cities_plan
        and "EqualTo(creditcardtype,VISA)" in cities_plan
    )
