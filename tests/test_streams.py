"""Tests that streaming jobs match batch results when input is split, redelivered or interrupted."""

from functools import partial
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from cinetill.jobs import checkout, expected_sql, orders, streams
from cinetill.sources.cart_index import CART_INDEX_TABLE
from cinetill.sources.store import Snapshot, load_tables
from cinetill.streaming.carts import INITIAL_CART_INDEX_TABLE, guest_carts
from cinetill.streaming.runner import read_stream
from tests.messy_shop import generate_messy_tables
from tests.support import (
    add_parquet_file,
    to_multiset,
    corrupt_parquet_files,
    feed,
    get_input_files,
    timestamp_at_minute,
    run_sql,
)


@pytest.fixture
def run_with_stops(spark, make_shop, out_dir, monkeypatch):
    """Stream a table in three chunks, injecting one failure before publishing and one after."""

    def run(job, table: str, order_rows=list):
        tables = generate_messy_tables(seed=2)
        rows = order_rows(tables[table])
        chunk_size = len(rows) // 3
        shop_dir = make_shop(**tables | {table: rows[:chunk_size]})
        original_publish = Snapshot.publish

        def run_with_failure(after_publish: bool):
            def failing_publish(*args, **kwargs):
                if after_publish:
                    original_publish(*args, **kwargs)
                raise OSError("stopped")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Snapshot, "publish", failing_publish)
                job(spark, shop_dir, out_dir, files_per_batch=1)

        run_with_failure(after_publish=False)
        add_parquet_file(shop_dir, table, rows[chunk_size : 2 * chunk_size])
        run_with_failure(after_publish=True)
        redelivered = rows[::7] if "event_id" in rows[0] else []
        add_parquet_file(shop_dir, table, rows[2 * chunk_size :] + redelivered)
        return shop_dir, job(spark, shop_dir, out_dir, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("job", "table", "batch_job", "written"),
    [
        (
            streams.stream_order_totals,
            "order_changes",
            orders.apply_line_changes,
            ["shop_orders", "rejected_line_changes"],
        ),
        (
            partial(streams.stream_order_totals, in_state_store=True),
            "order_changes",
            orders.apply_line_changes,
            ["shop_orders", "rejected_line_changes", "order_totals_seen"],
        ),
        (
            streams.stream_promotions,
            "account_events",
            orders.apply_promotions,
            ["shop_orders", "orderdetail", "customers"],
        ),
    ],
)
def test_stream_output_matches_batch_job(
    spark, run_with_stops, out_dir, job, table, batch_job, written
):
    shop_dir, report_df = run_with_stops(job, table)
    assert to_multiset(report_df) == to_multiset(
        batch_job(spark, shop_dir, f"{out_dir}-batch")
    )
    stream_tables = load_tables(spark, out_dir)
    batch_tables = load_tables(spark, f"{out_dir}-batch")
    for name in written:
        assert to_multiset(
            stream_tables[name], *batch_tables[name].columns
        ) == to_multiset(batch_tables[name])


def test_new_carts_get_consecutive_ids_across_restarts(spark, run_with_stops, out_dir):
    shop_dir, report_df = run_with_stops(
        streams.stream_new_carts, "customers", lambda rows: rows[::-1]
    )
    expected = run_sql(shop_dir, expected_sql("open_new_carts"))
    assert to_multiset(report_df, "orderid") == to_multiset(
        expected.select("orderid").fetchall()
    )
    assert to_multiset(report_df, "customerid") == to_multiset(
        expected.select("customerid").fetchall()
    )
    before_df, after_df = (
        load_tables(spark, path)["shop_orders"] for path in (shop_dir, out_dir)
    )
    assert to_multiset(after_df) == to_multiset(before_df) + to_multiset(
        report_df, *before_df.columns
    )


def test_missing_source_raises_and_empty_source_returns_no_rows(spark, tmp_path):
    add_parquet_file(tmp_path, "inventory", [])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_guest_carts(spark, str(tmp_path))
    (tmp_path / "store_requests.parquet").mkdir()
    assert streams.stream_guest_carts(spark, str(tmp_path)).isEmpty()


def test_running_stream_applies_late_events_and_removes_zero_quantity_lines(
    spark, make_shop, out_dir
):
    add, set_five, add_again, remove = feed(
        {"kind": "add"},
        {"kind": "set", "quantity": 5},
        {"kind": "add"},
        {"kind": "set", "quantity": 0},
        session_id=1,
        prod_id=2,
    )
    shop_dir = make_shop(store_requests=[add, add_again])
    snapshot = load_tables(spark, shop_dir)
    query = guest_carts(read_stream(snapshot, "store_requests")).start(
        snapshot.resume(out_dir)
    )
    try:
        for new_events, expected_quantities in [
            ([add], [2]),
            ([set_five], [6]),
            ([remove], []),
        ]:
            add_parquet_file(shop_dir, "store_requests", new_events)
            query.processAllAvailable()
            assert to_multiset(
                load_tables(spark, out_dir)["guest_cart_lines"], "quantity"
            ) == to_multiset(zip(expected_quantities))
    finally:
        query.stop()


def test_small_batches_read_and_write_only_affected_part_of_large_table(
    spark, make_shop, out_dir
):
    changes = feed(
        *({"orderid": n} for n in range(21)), kind="insert", new_price="1.00"
    )
    shop_dir = make_shop(order_changes=changes[:1])
    for start_id in range(0, 40_000, 10_000):
        rows = [
            (n, None, n, "0.00", "0.00", "0.00")
            for n in range(start_id, start_id + 10_000)
        ]
        add_parquet_file(shop_dir, "shop_orders", rows)
    streams.stream_order_totals(spark, shop_dir, out_dir)

    initial_files = set(Path(out_dir).glob("tables/shop_orders/*/*.parquet"))
    unaffected_files = [
        path
        for path in initial_files
        if min(pq.read_table(path)["orderid"].to_pylist()) > 21
    ]
    corrupt_parquet_files(unaffected_files)
    for change in changes[1:]:
        add_parquet_file(shop_dir, "order_changes", [change])
    totals_df = streams.stream_order_totals(spark, shop_dir, out_dir, files_per_batch=1)

    assert to_multiset(totals_df, "orderid", "netamount") == to_multiset(
        (n, "1.00") for n in range(21)
    )
    new_files = (
        set(Path(out_dir).glob("tables/shop_orders/*/*.parquet")) - initial_files
    )
    assert len(unaffected_files) >= 2 and load_tables(spark, out_dir).version == 21
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < 200


@pytest.fixture
def overtaken(make_shop):
    """Set up two checkouts for the last unit in stock, with only the later request delivered."""
    earlier_request, later_request = feed(
        {"customerid": 1}, {"customerid": 2}, kind="checkout", session_id=1
    )
    return earlier_request, make_shop(
        customers=[{"customerid": n, "balance": 500, "loyalty": 0} for n in (1, 2)],
        shop_orders=[
            {"orderid": n, "customerid": n, "totalamount": "1.00"} for n in (1, 2)
        ],
        orderdetail=[(1, 7, "1.00", 1), (2, 7, "1.00", 1)],
        inventory=[(7, 1, 0)],
        store_requests=[later_request],
    )


def test_out_of_order_checkout_is_recorded_as_late(spark, overtaken, out_dir):
    earlier_request, shop_dir = overtaken
    streams.stream_settlements(spark, shop_dir, out_dir)
    add_parquet_file(shop_dir, "store_requests", [earlier_request])
    streams.stream_settlements(spark, shop_dir, out_dir)
    late_df = load_tables(spark, out_dir)["late_checkouts"]
    assert to_multiset(late_df, "customerid", "outcome") == to_multiset(
        [(1, "no_stock")]
    )


def test_buffered_checkouts_settle_in_event_time_order_without_loss(
    spark, overtaken, out_dir
):
    earlier_request, shop_dir = overtaken
    settle = partial(
        streams.stream_settlements, spark, shop_dir, out_dir, hold_back_minutes=5
    )
    settle(more_to_come=True)
    assert to_multiset(
        load_tables(spark, out_dir)["settlements_held"], "event_id"
    ) == to_multiset([(2,)])
    add_parquet_file(
        shop_dir,
        "store_requests",
        [
            earlier_request,
            earlier_request | {"event_id": 3, "ts": timestamp_at_minute(7)},
        ],
    )
    settle(more_to_come=True)
    assert to_multiset(
        load_tables(spark, out_dir)["settlements_held"], "event_id"
    ) == to_multiset([(2,), (3,)])
    settle()
    snapshot = load_tables(spark, out_dir)
    assert (
        to_multiset(snapshot["payments"], "event_id") == to_multiset([(1,)])
        and snapshot["settlements_held"].isEmpty()
    )
    rejections = to_multiset(snapshot["rejected_checkouts"], "event_id", "reason")
    assert rejections == to_multiset([(2, "no_stock"), (3, "empty")])


def test_cart_lookup_skips_unrelated_order_files(
    spark, make_shop, out_dir, many_partitions
):
    def process_customer_events(customer_id: int) -> None:
        event = {
            "event_id": customer_id,
            "ts": timestamp_at_minute(customer_id),
            "customerid": customer_id,
        }
        add_parquet_file(shop_dir, "customers", [{"customerid": customer_id - 2}])
        add_parquet_file(
            shop_dir, "account_events", [event | {"kind": "promo", "promo": 50}]
        )
        add_parquet_file(
            shop_dir, "store_requests", [event | {"kind": "checkout", "session_id": 1}]
        )
        streams.stream_new_carts(spark, shop_dir, out_dir)
        streams.stream_promotions(spark, shop_dir, out_dir)
        streams.stream_settlements(spark, shop_dir, out_dir)

    # Spread customer IDs across the order files so that none can be pruned by customer ID.
    customer_by_order = {n: n * 7919 % 20_011 for n in range(1, 20_000)} | {
        20_001: -1,
        20_002: -2,
    }
    shop_dir = make_shop(
        customers=[{"customerid": n, "balance": 500, "loyalty": 0} for n in (-1, -2)],
        orderdetail=[(order_id, 7, "2.00", 1) for order_id in (20_001, 20_002)],
        products=[(7, None, "2.00")],
        inventory=[(7, 5, 0)],
    )
    for chunk in batched(customer_by_order.items(), 5001):
        add_parquet_file(
            shop_dir,
            "shop_orders",
            [
                (order_id, None, customer_id, "2.00", "0", "2.00")
                for order_id, customer_id in chunk
            ],
        )
    process_customer_events(-2)

    def find_large_files_without_key(table: str, column: str, key: int) -> set[Path]:
        keys_by_file = {
            path: pq.read_table(path)[column].to_pylist()
            for path in get_input_files(snapshot[table])
        }
        return {
            path
            for path, keys in keys_by_file.items()
            if len(keys) > 100 and key not in keys
        }

    snapshot = load_tables(spark, out_dir)
    unrelated_order_files = find_large_files_without_key(
        "shop_orders", "orderid", 20_001
    )
    unrelated_index_files = find_large_files_without_key(
        CART_INDEX_TABLE, "customerid", -1
    ) | find_large_files_without_key(INITIAL_CART_INDEX_TABLE, "customerid", -1)
    assert len(unrelated_order_files) >= 2 and len(unrelated_index_files) >= 7
    corrupt_parquet_files(unrelated_order_files | unrelated_index_files)
    process_customer_events(-1)

    snapshot = load_tables(spark, out_dir)
    assert to_multiset(snapshot["payments"], "customerid", "balance") == to_multiset(
        [(-2, 400), (-1, 400)]
    )
    cart_by_customer = dict(
        snapshot[CART_INDEX_TABLE].filter("customerid < 0").collect()
    )
    assert cart_by_customer == {-4: 20_003, -2: 20_004, -3: 20_005, -1: 20_006}


def test_cart_index_is_rebuilt_after_another_job_modifies_orders(
    spark, make_shop, out_dir
):
    first_promo, second_promo = feed(
        {"promo": 10}, {"promo": 50}, kind="promo", customerid=1
    )
    shop_dir = make_shop(
        customers=[(1,)],
        shop_orders=[(1, None, 1, None, "0", None, "Paid")],
        orderdetail=[(1, 7, "2.00", 1)],
        products=[(7, None, "2.00")],
        account_events=[first_promo],
        order_changes=feed({"kind": "status", "orderid": 1}),
    )
    assert streams.stream_promotions(spark, shop_dir, out_dir).isEmpty()
    orders.set_order_status(spark, out_dir, out_dir)
    add_parquet_file(shop_dir, "account_events", [second_promo])
    assert to_multiset(
        streams.stream_promotions(spark, shop_dir, out_dir), "netamount"
    ) == to_multiset([("1.00",)])


def test_stateful_totals_raise_instead_of_overwriting_external_changes(
    spark, make_shop, out_dir
):
    changes = feed(
        {"kind": "insert", "new_price": "1.00"}, {"kind": "status"}, orderid=1
    )
    shop_dir = make_shop(
        shop_orders=[(1, None, 1, "2.00", "0", "2.00")], order_changes=changes
    )
    streams.stream_order_totals(spark, shop_dir, out_dir, in_state_store=True)
    assert any(Path(out_dir).glob("streams/running_order_totals/state/*"))
    assert orders.apply_line_changes(spark, out_dir, out_dir).isEmpty()
    with pytest.raises(ValueError, match="Other jobs have changed"):
        streams.stream_order_totals(spark, shop_dir, out_dir, in_state_store=True)
