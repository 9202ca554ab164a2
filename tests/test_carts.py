"""Tests for the saved cart and guest cart jobs and their output tables."""

from collections import Counter
from random import Random

from cinetill.jobs import carts
from cinetill.operators.guest_carts import quote_guest_carts, price_guest_lines
from cinetill.schemas import SCHEMAS
from cinetill.sources.store import load_tables
from tests.support import to_multiset, feed, timestamp_at_minute

CART = (1, None, 7, None, "15", None, None)
PRODUCTS = [(key, 1, "2.00") for key in range(1, 7)]


def add(prod_id: int) -> dict:
    return {"kind": "add", "prod_id": prod_id}


def make_set_quantity_event(prod_id: int, quantity: int) -> dict:
    return {"kind": "set", "prod_id": prod_id, "quantity": quantity}


def test_edits_upsert_and_delete_lines_and_recalculate_cart_totals(
    spark, make_shop, out_dir
):
    requests = feed(
        add(1),
        add(1),
        make_set_quantity_event(2, 0),
        make_set_quantity_event(3, 4),
        add(4),
        make_set_quantity_event(5, 9),
        session_id=1,
        customerid=7,
    )
    shop = make_shop(
        store_requests=requests,
        shop_orders=[CART],
        orderdetail=[
            (1, 1, "9.00", 1),
            (1, 1, "9.00", 1),
            (1, 2, "9.00", 1),
            (1, 5, "0.50", 1),
            (8, 1, "9.00", 1),
        ],
        products=PRODUCTS,
        inventory=[(1, 3), (5, 8)],
    )
    carts.edit_saved_carts(spark, shop, out_dir)
    snapshot = load_tables(spark, out_dir)
    assert to_multiset(snapshot["orderdetail"]) == to_multiset(
        [(1, 1, "6.00", 3), (1, 4, "2.00", 1), (1, 5, "0.50", 1), (8, 1, "9.00", 1)]
    )
    assert to_multiset(
        snapshot["shop_orders"], "netamount", "totalamount"
    ) == to_multiset([("8.50", "9.78")])
    assert to_multiset(
        snapshot["rejected_cart_edits"], "event_id", "reason"
    ) == to_multiset([(2, "no_stock"), (6, "no_stock")])


def test_long_edit_history_across_partitions_matches_sequential_replay(
    spark, make_shop, many_partitions
):
    rng = Random(1)
    stock = {1: 6, 2: 0, 3: None, 4: 2, 5: -1}
    saved_quantities = {1: 9, 2: 2, 5: 1}
    edits = [
        (
            add(prod_id)
            if rng.random() < 0.75
            else make_set_quantity_event(prod_id, rng.choice([0, 0, 1, 5, 7]))
        )
        for prod_id in rng.choices(range(1, 7), weights=[20, 1, 1, 1, 1, 1], k=1500)
    ]
    quantities = Counter(saved_quantities)
    rejected_counts = Counter()
    for edit in edits:
        prod_id = edit["prod_id"]
        if edit["kind"] == "add" or quantities[prod_id]:
            requested_quantity = edit.get("quantity", quantities[prod_id] + 1)
            if stock.get(prod_id) is not None and requested_quantity > max(
                stock[prod_id], 0
            ):
                rejected_counts[prod_id] += 1
            else:
                quantities[prod_id] = requested_quantity
    shop = make_shop(
        store_requests=feed(*edits, session_id=1, customerid=7),
        shop_orders=[CART],
        orderdetail=[
            (1, prod_id, None, quantity)
            for prod_id, quantity in saved_quantities.items()
        ],
        products=PRODUCTS,
        inventory=stock.items(),
    )
    result_df = carts.edit_saved_carts(spark, shop)
    assert to_multiset(result_df, "prod_id", "quantity", "rejected") == to_multiset(
        (p, quantities[p], rejected_counts[p]) for p in range(1, 7)
    )


def test_guest_set_overwrites_quantity_and_stockout_blocks_edits(spark, make_shop):
    requests = feed(
        add(1),
        add(1),
        make_set_quantity_event(1, 5),
        add(1),
        add(2),
        add(2),
        make_set_quantity_event(3, -4),
        session_id=1,
    )
    shop = make_shop(
        store_requests=requests[::-1] + requests,
        inventory=[(2, 9, 0, timestamp_at_minute(6))],
    )
    assert to_multiset(carts.replay_guest_carts(spark, shop)) == to_multiset(
        [(1, 1, 6), (1, 2, 1)]
    )


def test_quote_truncates_cents_only_in_legacy_mode(frame):
    tables = (
        frame(
            "session_id int, prod_id bigint, quantity bigint", [(1, 1, 2), (1, 2, 1)]
        ),
        frame(SCHEMAS["products"], [(1, 1, "12.99"), (2, 1, "5.00")]),
        frame(SCHEMAS["inventory"], [(2, 0, 0, timestamp_at_minute(0))]),
    )
    assert to_multiset(quote_guest_carts(price_guest_lines(*tables))) == to_multiset(
        [(1, 2, "25.98", "29.88")]
    )
    assert to_multiset(
        quote_guest_carts(price_guest_lines(*tables, legacy=True)), "total"
    ) == to_multiset([("27.60",)])


def test_guest_cart_merge_overwrites_saved_quantity_idempotently(
    spark, make_shop, out_dir
):
    login = {"kind": "login", "customerid": 7}
    shop = make_shop(
        store_requests=feed(
            add(1),
            add(2),
            make_set_quantity_event(3, 5),
            add(99),
            login,
            add(4),
            session_id=1,
        ),
        shop_orders=[CART],
        orderdetail=[(1, 1, "4.00", 2), (1, 1, "4.00", 2), (1, 3, "1.00", 1)],
        products=PRODUCTS,
        inventory=[(3, 4)],
    )
    for source in (shop, out_dir):
        carts.merge_guest_carts(spark, source, out_dir)
        snapshot = load_tables(spark, out_dir)
        assert to_multiset(snapshot["orderdetail"]) == to_multiset(
            [(1, 1, "2.00", 1), (1, 2, "2.00", 1), (1, 3, "1.00", 1)]
        )
        assert to_multiset(
            snapshot["shop_orders"], "netamount", "totalamount"
        ) == to_multiset([("5.00", "5.75")])
        assert to_multiset(
            snapshot["rejected_guest_lines"], "prod_id", "reason"
        ) == to_multiset([(3, "no_stock"), (99, "unknown_product")])


def test_new_carts_are_appended_once(spark, messy_shop, out_dir):
    new_carts_df = carts.open_new_carts(spark, messy_shop, out_dir)
    assert (
        carts.open_new_carts(spark, out_dir, out_dir).isEmpty()
        and not new_carts_df.isEmpty()
    )
    before_df, after_df = (
        load_tables(spark, path)["shop_orders"] for path in (messy_shop, out_dir)
    )
    assert to_multiset(after_df) == to_multiset(before_df) + to_multiset(
        new_carts_df, *before_df.columns
    )
