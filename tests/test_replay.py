"""The distributed replay produces the same tables as processing events serially."""

from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from cinetill.jobs.replay import replay_storefront
from cinetill.plans import ordering
from cinetill.replay import period
from cinetill.replay.timeline import iter_periods, build_storefront_steps
from cinetill.sources.store import Snapshot, load_tables
from tests.messy_shop import generate_messy_tables
from tests.serial_shop import SerialShop
from tests.support import add_parquet_file, to_multiset, feed, timestamp_at_minute


def assert_matches_serial_replay(spark, data_dir: str, out_dir: str) -> None:
    serial = SerialShop(load_tables(spark, data_dir)).run()
    actual = load_tables(spark, out_dir)
    expected = {
        "inventory": serial.inventory.values(),
        "customers": serial.customers.values(),
        "shop_orders": serial.orders.values(),
        "orderdetail": [line for lines in serial.lines.values() for line in lines],
    }
    for name, rows in expected.items():
        columns = actual[name].columns
        assert to_multiset(actual[name]) == to_multiset(
            [row.get(c) for c in columns] for row in rows
        ), name
    assert (
        actual["replay_log"].filter("outcome = 'paid'").count() == serial.payments > 0
    )
    edits = actual["replay_log"].filter("kind in ('add', 'set')")
    assert to_multiset(edits, "event_id", "outcome") == to_multiset(
        serial.edit_outcomes.items()
    )


def test_month_of_events_matches_serial_replay(spark, sample_shop, out_dir):
    accounts = replay_storefront(spark, sample_shop, out_dir)
    assert_matches_serial_replay(spark, sample_shop, out_dir)
    account_columns = ["customerid", "balance", "loyalty"]
    assert to_multiset(accounts, *account_columns) == to_multiset(
        load_tables(spark, out_dir)["customers"], *account_columns
    )


def generate_high_activity_tables() -> dict[str, list]:
    """Generate messy tables with orphan order lines and enough stock and funds for repeat orders."""
    tables = generate_messy_tables(seed=11)
    tables["inventory"] = [
        (p, stock and stock * 4, *rest) for p, stock, *rest in tables["inventory"]
    ]
    tables["customers"] = [
        c | {"balance": c["balance"] + 9000} for c in tables["customers"]
    ]
    tables["orderdetail"] += [(orderid, 1, "5.00", 1) for orderid in range(130, 140)]
    return tables


@pytest.fixture
def busy_shop(make_shop) -> str:
    return make_shop(**generate_high_activity_tables())


def test_replay_resumes_after_failure_without_duplicates(
    spark, busy_shop, out_dir, monkeypatch
):
    original_publish = Snapshot.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Snapshot, "publish", publish_then_fail)
        replay_storefront(spark, busy_shop, out_dir, until=timestamp_at_minute(25))
    assert load_tables(spark, out_dir)["replay_log"].agg(F.max("ts")).first()[
        0
    ] == timestamp_at_minute(24)

    replay_storefront(spark, busy_shop, out_dir)
    assert_matches_serial_replay(spark, busy_shop, out_dir)
    log = load_tables(spark, out_dir)["replay_log"]
    steps = build_storefront_steps(
        *load_tables(spark, busy_shop).read(
            "store_requests", "account_events", "inventory"
        )
    )
    assert to_multiset(log, "feed", "event_id", "line") == to_multiset(
        steps, "feed", "event_id", "line"
    )


def test_periods_cover_all_steps_in_order(spark, sample_shop):
    shop = load_tables(spark, sample_shop)
    steps = build_storefront_steps(
        *shop.read("store_requests", "account_events", "inventory")
    )
    periods = [df.orderBy("turn").collect() for df in iter_periods(steps, days=10)]
    assert len(periods) > 2 and all(
        (rows[-1].ts - rows[0].ts).days < 10 for rows in periods
    )
    assert [step.turn for rows in periods for step in rows] == list(
        range(1, steps.count() + 1)
    )


def test_hot_customer_events_are_preaggregated_before_sequential_replay(
    spark, busy_shop, out_dir, monkeypatch
):
    row_counts, original_run = [], period._run_tills

    def capture_row_counts(*dfs):
        row_counts.append(sum(df.filter("customerid = 1").count() for df in dfs))
        return original_run(*dfs)

    monkeypatch.setattr(period, "_run_tills", capture_row_counts)
    rng = Random(3)
    edits = [
        {
            "event_id": 10**6 + number,
            "ts": timestamp_at_minute(rng.randrange(60)),
            "session_id": 1,
            "customerid": 1,
            "kind": rng.choice(["add", "add", "set"]),
            "prod_id": rng.randrange(4),
            "quantity": rng.choice([None, -1, 0, 1, 2, 3, 50]),
        }
        for number in range(20_000)
    ]
    add_parquet_file(busy_shop, "store_requests", edits)
    account_events = [
        edit
        | {
            "kind": rng.choice(["top_up", "promo"]),
            "amount": number % 9 - 3,
            "promo": number,
        }
        for number, edit in zip(cycle(range(-5, 96)), edits[:5000])
    ]
    add_parquet_file(busy_shop, "account_events", account_events)
    replay_storefront(spark, busy_shop, out_dir)
    assert_matches_serial_replay(spark, busy_shop, out_dir)
    assert max(row_counts) < 1000


def test_customers_without_checkout_skip_sequential_replay(
    spark, make_shop, out_dir, monkeypatch
):
    replayed_ids = set()
    original_run = period._run_tills

    def capture_customer_ids(*dfs):
        replayed_ids.update(row.customerid for df in dfs for row in df.collect())
        return original_run(*dfs)

    monkeypatch.setattr(period, "_run_tills", capture_customer_ids)
    tables = generate_high_activity_tables()
    tables["store_requests"] = [
        request
        for request in tables["store_requests"]
        if request["kind"] != "checkout" or (request["customerid"] or 0) % 2
    ]
    shop = make_shop(**tables)
    replay_storefront(spark, shop, out_dir)
    assert_matches_serial_replay(spark, shop, out_dir)
    assert replayed_ids and all(customerid % 2 for customerid in replayed_ids)


def test_outcomes_without_checkout_reflect_stock_changes_and_signup(
    spark, make_shop, out_dir
):
    # The sign-up form contains synthetic test data.
    form = {
        "kind": "signup",
        "email": "a@b.cd",
        "address1": "Nowhere 1",
        "creditcard": "0" * 16,
    }
    form |= {"username": "newcomer", "password": "made-up", "confirmation": "made-up"}
    scenario = [
        ({"customerid": 2, "kind": "add", "prod_id": 7}, "applied"),
        ({"customerid": 2, "kind": "add", "prod_id": 7}, "applied"),
        ({"customerid": 1, "kind": "checkout"}, "paid"),
        ({"customerid": 2, "kind": "add", "prod_id": 7}, "no_stock"),
        ({"customerid": 2, "kind": "promo", "promo": 25}, "applied"),
        ({"customerid": 2, "kind": "add", "prod_id": 99}, "unknown_product"),
        ({"customerid": 3, "kind": "top_up", "amount": 5}, "unknown_customer"),
        ({"customerid": 3, "kind": "add", "prod_id": 7}, "no_cart"),
        (form, "applied"),
        ({"customerid": 3, "kind": "set", "prod_id": 7, "quantity": 1}, "ignored"),
        ({"customerid": 3, "kind": "promo", "promo": 50}, "applied"),
        ({"customerid": 3, "kind": "add", "prod_id": 7}, "applied"),
        ({"customerid": 3, "kind": "top_up", "amount": 7}, "applied"),
        ({"customerid": 4, "kind": "promo", "promo": 10}, "unknown_customer"),
    ]
    events = feed(*(event for event, _ in scenario), session_id=1)
    cart = {"tax": "0.00", "netamount": "0.00", "totalamount": "0.00"}
    shop = make_shop(
        customers=[{"customerid": key, "balance": 0, "loyalty": 0} for key in (1, 2)],
        shop_orders=[cart | {"orderid": key, "customerid": key} for key in (1, 2)],
        orderdetail=[(1, 7, "0.00", 2)],
        products=[{"prod_id": 7, "price": "1.01"}],
        inventory=[{"prod_id": 7, "stock": 3, "units_sold": 0}],
        store_requests=[e for e in events if e["kind"] in ("add", "set", "checkout")],
        account_events=[
            e for e in events if e["kind"] in ("signup", "top_up", "promo")
        ],
    )
    replay_storefront(spark, shop, out_dir)
    actual = load_tables(spark, out_dir)
    expected_outcomes = enumerate((outcome for _, outcome in scenario), start=1)
    assert to_multiset(actual["replay_log"], "event_id", "outcome") == to_multiset(
        expected_outcomes
    )
    lines = to_multiset(actual["orderdetail"], "orderid", "price", "quantity")
    # The paid checkout creates cart 3, so the new customer gets cart 4.
    assert lines == to_multiset([(1, "0.00", 2), (2, "1.52", 2), (4, "1.01", 1)])
    assert_matches_serial_replay(spark, shop, out_dir)


def spy_on_replay_passes(monkeypatch) -> list[set[int]]:
    """Record the customer IDs replayed in each pass."""
    passes, original_run = [], period._run_tills

    def capture_customer_ids(entries, *dfs):
        passes.append(
            {row.customerid for row in entries.select("customerid").collect()}
        )
        return original_run(entries, *dfs)

    monkeypatch.setattr(period, "_run_tills", capture_customer_ids)
    return passes


def make_sequential_checkout_shop(
    make_shop, carts: list[list[int]], stocks: dict[int, int]
) -> str:
    """Create a shop where customers check out in ID order with one unit of each cart product."""
    keys = range(1, len(carts) + 1)
    cart = {"tax": "0.00", "netamount": "0.00", "totalamount": "0.00"}
    return make_shop(
        customers=[{"customerid": key, "balance": 0, "loyalty": 0} for key in keys],
        shop_orders=[cart | {"orderid": key, "customerid": key} for key in keys],
        orderdetail=[
            (key, product, "0.00", 1) for key in keys for product in carts[key - 1]
        ],
        products=[{"prod_id": product, "price": "0.00"} for product in stocks],
        inventory=[
            {"prod_id": p, "stock": stock, "units_sold": 0}
            for p, stock in stocks.items()
        ],
        store_requests=feed(
            *({"customerid": k, "kind": "checkout"} for k in keys), session_id=1
        ),
    )


def test_shifted_stockout_does_not_replay_all_later_buyers(
    spark, make_shop, out_dir, monkeypatch
):
    # Buyer 2 is rejected for product 2, so product 1 sells out one buyer later than first estimated.
    carts = [[2], [1, 2], *[[1]] * 398]
    shop = make_sequential_checkout_shop(make_shop, carts, stocks={1: 100, 2: 1})
    passes = spy_on_replay_passes(monkeypatch)
    replay_storefront(spark, shop, out_dir)
    assert_matches_serial_replay(spark, shop, out_dir)
    assert [400 in customers for customers in passes].count(True) == 2
    assert max(map(len, passes[2:])) < 40


def test_mispredicted_stockout_does_not_reject_orders(spark, make_shop, out_dir):
    # The later buyers of product 1, except the last, are rejected because product 2 is out of stock.
    carts = [[2], [1, 2], *[[1]] * 99, *[[1, 2]] * 298, [1]]
    shop = make_sequential_checkout_shop(make_shop, carts, stocks={1: 100, 2: 1})
    replay_storefront(spark, shop, out_dir)
    assert_matches_serial_replay(spark, shop, out_dir)
    assert (
        load_tables(spark, out_dir)["shop_orders"]
        .filter("orderid = 400")
        .first()
        .status
    )


def test_customers_exceeding_task_row_limit_match_serial_replay(
    spark, busy_shop, out_dir, monkeypatch, many_partitions
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 8)
    monkeypatch.setattr(period, "ROWS_PER_TASK", 8)
    monkeypatch.setattr(period, "_MOST_PASSES_APART", 2)
    replay_storefront(spark, busy_shop, out_dir)
    assert_matches_serial_replay(spark, busy_shop, out_dir)


def test_replay_of_empty_shop_returns_no_rows(spark, empty_shop):
    assert replay_storefront(spark, empty_shop).isEmpty()
