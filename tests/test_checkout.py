"""Tests for the checkout and inventory jobs and their output tables."""

from datetime import date

from cinetill.jobs import checkout, inventory
from cinetill.operators.checkout import charge_customers
from cinetill.sources.store import load_tables
from tests.support import to_multiset, feed, timestamp_at_minute


def account(customer_id: int, balance: int, loyalty: int = 0) -> dict:
    return {"customerid": customer_id, "balance": balance, "loyalty": loyalty}


def test_rejected_order_leaves_stock_available_for_later_orders(
    spark, make_shop, out_dir
):
    requests = [{"customerid": key} for key in (1, 2, 3, 1, 4, 9)]
    requests[2]["pay_method"] = "use_points"
    order_date = date(2021, 1, 1)
    today = date(2021, 12, 1)
    shop = make_shop(
        store_requests=feed(*requests, kind="checkout", session_id=1),
        customers=[
            account(1, 5000),
            account(2, 5000),
            account(3, 0, 1150),
            account(4, 1149, 9999),
        ],
        shop_orders=[
            (key, order_date, key, "10.00", "15", "11.50", None) for key in (1, 2, 3, 4)
        ],
        orderdetail=[(1, 1, None, 3), (2, 1, None, 4), (3, 1, None, 2), (4, 1, None, 1)]
        + [(2, 2, None, 1), (3, 2, None, 1)],
        inventory=[(1, 5, 10, None), (2, 1, None, timestamp_at_minute(-60))],
    )
    outcomes = (
        checkout.settle_orders(spark, shop, out_dir).orderBy("event_id").collect()
    )
    assert [row.outcome for row in outcomes] == [
        "paid",
        "no_stock",
        "paid",
        "empty",
        "no_funds",
        "no_cart",
    ]

    store = load_tables(spark, out_dir)
    assert store.version == 1
    assert to_multiset(store["inventory"]) == to_multiset(
        [(1, 0, 15, timestamp_at_minute(3)), (2, 0, None, timestamp_at_minute(-60))]
    )
    assert to_multiset(
        store["customers"], "customerid", "balance", "loyalty"
    ) == to_multiset([(1, 3850, 58), (2, 5000, 0), (3, 0, 58), (4, 1149, 9999)])
    assert to_multiset(store["shop_orders"].drop("netamount", "tax")) == to_multiset(
        [
            (1, order_date, 1, "11.50", "Paid"),
            (2, order_date, 2, "11.50", None),
            (3, order_date, 3, "11.50", "Paid"),
            (4, order_date, 4, "11.50", None),
            (5, today, 1, "0.00", None),
            (6, today, 3, "0.00", None),
        ]
    )
    assert to_multiset(
        store["rejected_checkouts"], "event_id", "reason"
    ) == to_multiset([(2, "no_stock"), (4, "empty"), (5, "no_funds"), (6, "no_cart")])


def test_customer_is_charged_once_except_in_legacy_mode(spark, make_shop, out_dir):
    shop = make_shop(
        customers=[account(1, 5000), account(2, 7)],
        shop_orders=[(1, None, 1, None, None, "11.50", "Paid")],
    )
    checkout.charge_customers(spark, shop, out_dir)
    assert to_multiset(
        load_tables(spark, out_dir)["customers"], "balance", "loyalty"
    ) == to_multiset([(3850, 58), (7, 0)])
    tables = load_tables(spark, shop).read("shop_orders", "customers", "store_requests")
    assert charge_customers(*tables, legacy=True).first().balance == 3839


def test_consume_inventory_preserves_sum_of_stock_and_units_sold(
    spark, messy_shop, out_dir
):
    inventory.consume_inventory(spark, messy_shop, out_dir)
    before, after = (
        load_tables(spark, path)["inventory"] for path in (messy_shop, out_dir)
    )
    invariants = ["prod_id", "bigint(stock) + units_sold", "empty_date"]
    assert to_multiset(before) != to_multiset(after) and to_multiset(
        before.selectExpr(invariants).collect()
    ) == to_multiset(after.selectExpr(invariants).collect())


def test_stockout_alerts_fire_only_at_exactly_zero_and_keep_the_earliest(
    spark, make_shop, out_dir
):
    shop = make_shop(
        shop_orders=[
            {"orderid": 1, "status": "Paid"},
            {"orderid": 2, "orderdate": date(2021, 1, 1), "status": "Paid"},
        ],
        orderdetail=[
            (order_id, product_id, None, order_id + 1)
            for order_id in (1, 2)
            for product_id in (1, 2, 3)
        ],
        inventory=[(1, 3), (2, 2), (3, 5, 0, timestamp_at_minute(-60))],
    )
    assert to_multiset(inventory.stockout_alerts(spark, shop, out_dir)) == to_multiset(
        [(1, timestamp_at_minute(0), 2), (3, timestamp_at_minute(-60), None)]
    )
    assert to_multiset(
        load_tables(spark, out_dir)["inventory"], "empty_date"
    ) == to_multiset(zip([timestamp_at_minute(0), None, timestamp_at_minute(-60)]))
