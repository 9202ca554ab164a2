"""Tests for pricing, order amounts and promotions, and the output tables of their jobs."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cinetill.functions.money import deflate_price
from cinetill.jobs import orders
from cinetill.operators import pricing, promotions
from cinetill.schemas import SCHEMAS
from cinetill.sources.store import load_tables
from tests.support import to_multiset, feed


def test_merge_duplicate_lines_uses_unweighted_mean_price(frame):
    lines = [
        (1, 1, "10.00", 1),
        (1, 1, "30.00", 3),
        (1, 1),
        (2, 1, "-0.01", 1),
        (2, 1, "0.00"),
        (3, 1),
    ]
    assert to_multiset(
        pricing.merge_duplicate_lines(frame(SCHEMAS["orderdetail"], lines))
    ) == to_multiset(
        [(1, 1, "20.00", 4, 3), (2, 1, "-0.01", 1, 2), (3, 1, None, None, 1)]
    )


def test_mean_price_just_below_half_a_cent_rounds_down(frame):
    lines = [(1, 1, "0.01", 1)] * 10_000 + [(1, 1, "0.00", 1)] * 10_001
    assert (
        pricing.merge_duplicate_lines(frame(SCHEMAS["orderdetail"], lines))
        .first()
        .price
        == 0
    )


def test_deflate_price_matches_exact_arithmetic_with_half_up_rounding(frame):
    cases = [
        (Decimal(cents) / 100, years)
        for cents in [*range(-1300, 1300), 10**9 + 25, 3 * 10**14, 123456789012345675]
        for years in [*range(-3, 9), 30, 100]
    ]
    max_price = Decimal(10**18 - 1) / 100
    cases += [(max_price, years) for years in (101, 500, 2020, 2127, 2128, 5000, -1)]
    cases += [(Decimal("0.07"), -years) for years in (101, 1500, 1990, 2100, 7978)]
    prices = frame("price decimal(18,2), years int", cases)
    deflated_price = deflate_price(
        F.col("price"), F.col("years"), 0.02, {years for _, years in cases}
    )
    for price, years, result in prices.select("*", deflated_price).collect():
        exact_cents = Fraction(price) * 100 / Fraction(51, 50) ** years
        cents = int(exact_cents + Fraction(1 if exact_cents > 0 else -1, 2))
        assert result == (Decimal(cents) / 100 if abs(cents) < 10**18 else None)


def test_unit_price_is_rounded_before_multiplying_by_quantity(spark, make_shop):
    shop = make_shop(
        shop_orders=[{"orderid": 1, "orderdate": date(2019, 6, 1), "tax": "15"}],
        orderdetail=[(1, 1, "99.00", 1), (1, 1, None, 2)],
        products=[(1, 1, "10.00")],
    )
    assert to_multiset(orders.backfill_order_prices(spark, shop)) == to_multiset(
        [(1, 1, "28.83", "33.15", True)]
    )


def test_backfill_order_prices_is_idempotent(spark, messy_shop, out_dir):
    report = orders.backfill_order_prices(spark, messy_shop, out_dir)
    first_run = load_tables(spark, out_dir)
    orders.backfill_order_prices(spark, out_dir, out_dir)
    second_run = load_tables(spark, out_dir)
    columns = ["orderid", "netamount", "totalamount"]
    assert (
        to_multiset(report, *columns)
        == to_multiset(first_run["shop_orders"], *columns)
        == to_multiset(second_run["shop_orders"], *columns)
    )
    assert second_run.version == 2 and to_multiset(
        second_run["orderdetail"]
    ) == to_multiset(first_run["orderdetail"])


def test_apply_line_changes_rounds_tax_per_change_and_records_rejections(
    spark, make_shop, out_dir
):
    inserts = feed(
        {},
        {},
        {},
        {"new_quantity": 3},
        kind="insert",
        orderid=1,
        prod_id=1,
        new_price="0.10",
        new_quantity=2,
    )
    shop = make_shop(
        order_changes=inserts + inserts,
        shop_orders=[
            (1, None, 7, "0", "15", "0", None),
            (2, None, 7, "1", "15", "2", "Paid"),
        ],
        inventory=[(1, 2)],
    )
    assert to_multiset(orders.apply_line_changes(spark, shop, out_dir)) == to_multiset(
        [(1, "0.30", "0.36", 3, 1)]
    )
    store = load_tables(spark, out_dir)
    assert to_multiset(store["shop_orders"], "orderid", "totalamount") == to_multiset(
        [(1, "0.36"), (2, "2.00")]
    )
    assert to_multiset(
        store["rejected_line_changes"], "event_id", "reason"
    ) == to_multiset([(4, "no_stock")])


def test_promotions_apply_only_to_carts_and_do_not_compound(spark, make_shop, out_dir):
    shop = make_shop(
        customers=[(1,), (2,)],
        account_events=feed({"promo": 50}, {"promo": 10}, kind="promo", customerid=1),
        shop_orders=[
            (1, None, 1, None, "15", None, None),
            (2, None, 1, "5", "15", "5.75", "Paid"),
        ],
        orderdetail=[(1, 1, "7.00", 2), (2, 1, "5.00", 1)],
        products=[(1, 1, "20.00")],
    )
    for source in (shop, out_dir):
        assert to_multiset(
            orders.apply_promotions(spark, source, out_dir)
        ) == to_multiset([(1, 1, 10, 1, "36.00", "41.40")])
        store = load_tables(spark, out_dir)
        assert to_multiset(store["orderdetail"]) == to_multiset(
            [(1, 1, "36.00", 2), (2, 1, "5.00", 1)]
        )
        assert to_multiset(store["shop_orders"], "totalamount") == to_multiset(
            [("41.40",), ("5.75",)]
        )
        assert to_multiset(store["customers"], "customerid", "promo") == to_multiset(
            [(1, 10), (2, None)]
        )

    tables = store.read("customers", "shop_orders", "orderdetail", "products")
    legacy_result = promotions.apply_promotions(*tables, legacy=True)
    assert to_multiset(legacy_result.carts, "netamount", "totalamount") == to_multiset(
        [("-360.00", "-414.00")]
    )
    assert to_multiset(legacy_result.lines, "price") == to_multiset(
        [("-360.00",), ("-180.00",)]
    )


def test_latest_status_change_applies_even_if_it_reopens_the_order(
    spark, make_shop, out_dir
):
    changes = feed(
        {"new_status": "Shipped"},
        {},
        {"orderid": 9, "new_status": "Paid"},
        kind="status",
        orderid=1,
    )
    paid_orders = [
        (key, date(2020, 1, 1), 7, "1.00", "15.00", "1.15", "Paid") for key in (1, 2)
    ]
    orders.set_order_status(
        spark, make_shop(order_changes=changes[::-1], shop_orders=paid_orders), out_dir
    )
    assert to_multiset(load_tables(spark, out_dir)["shop_orders"]) == to_multiset(
        [(*paid_orders[0][:-1], None), paid_orders[1]]
    )
