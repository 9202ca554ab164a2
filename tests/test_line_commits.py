"""Tests that order lines and amounts are updated atomically and match a sequential replay."""

from random import Random

from cinetill.jobs import expected_sql, orders
from cinetill.sources.store import load_tables, open_store
from tests.support import to_multiset, feed, run_sql


def change(
    kind: str, product_id: int | None, price: str | None = None, quantity: int = 1
) -> dict:
    return {
        "kind": kind,
        "prod_id": product_id,
        "new_price": price,
        "new_quantity": quantity,
    }


def test_commit_is_atomic_and_idempotent_and_records_rejections(
    spark, make_shop, out_dir, stopped
):
    changes = feed(
        change("insert", 7, "9.00"),
        change("update", 7, "5.00", quantity=4),
        change("update", 7, "3.10"),
        change("delete", 8),
        change("insert", 8, "0.10"),
        change("delete", 8, "77.00", quantity=99),
        change("update", 8, "1.00"),
        change("insert", 8),
        change("insert", 99),
        change("insert", None),
        change("insert", 8) | {"orderid": 5},
        orderid=1,
        old_price="50.00",
    )
    shop = make_shop(
        shop_orders=[(n, None, 1, "3.00", "15", "3.45") for n in (1, 2)],
        orderdetail=[(1, 7, "1.00", 1), (1, 7, "2.00", 2), (2, 7), (2, 7)],
        products=[(7,), (8,)],
        inventory=[(7, 3)],
        order_changes=changes[::-1] + changes[:3],
    )
    with stopped():
        orders.commit_line_changes(spark, shop, out_dir)
    assert open_store(spark, out_dir).version == 0

    for source in (shop, out_dir):
        report = orders.commit_line_changes(spark, source, out_dir)
        assert to_multiset(report) == to_multiset(
            [(1, 4, 6, "3.10", "3.57", 2, "3.10")]
        )
    assert orders.apply_line_changes(spark, out_dir).isEmpty()
    store = load_tables(spark, out_dir)
    assert to_multiset(store["orderdetail"]) == to_multiset(
        [(1, 7, "3.10", 1), (1, 8, None, 1), (2, 7, None, None), (2, 7, None, None)]
    )
    assert dict(
        store["rejected_line_commits"].select("event_id", "reason").collect()
    ) == {
        1: "line_exists",
        2: "no_stock",
        4: "no_line",
        7: "no_line",
        9: "no_product",
        10: "no_product",
        11: "no_order",
    }


def test_skewed_line_changes_match_sequential_replay(spark, make_shop, many_partitions):
    rng = Random(2)
    kinds = ["insert", "delete", *["update"] * 6]
    changes = [
        change(
            rng.choice(kinds),
            rng.choice([7, 7, 7, 8]),
            f"0.{n % 100:02}",
            rng.randrange(5),
        )
        for n in range(300)
    ]
    shop = make_shop(
        shop_orders=[(1, None, 1, "1.00", "7.25", "1.07")],
        orderdetail=[(1, 7, "1.00", 1)],
        products=[(7,), (8,)],
        inventory=[(7, 3)],
        order_changes=feed(*changes, orderid=1),
    )
    (order,) = report = orders.commit_line_changes(spark, shop).collect()
    assert order.netamount == order.line_net and min(order.applied, order.rejected) > 50
    assert to_multiset(report) == to_multiset(
        run_sql(shop, expected_sql("commit_line_changes")).fetchall()
    )
