"""Tests for chaining batch and streaming jobs on one store, and for scratch file cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cinetill.jobs import (
    accounts,
    carts,
    checkout,
    inventory,
    migration,
    orders,
    streams,
)
from cinetill.plans.lineage import get_app_checkpoint_dir
from cinetill.schemas import SCHEMAS
from cinetill.sources.store import load_tables
from tests.support import make_arrow_table, to_multiset, feed


@pytest.fixture
def tables() -> dict[str, list]:
    """Return input tables in which a customer adds a second unit to cart 1 and checks out.

    An orphan order line references order 2, which does not exist.
    """
    return {
        "customers": [{"customerid": n, "balance": 5000, "loyalty": 0} for n in (1, 2)],
        "products": [(7, None, "1.00")],
        "inventory": [(7, 10, 0)],
        "shop_orders": [(1, None, 1, "1.00", "0.00", "1.00")],
        "orderdetail": [(1, 7, "1.00", 1), (2, 7, "30.00", 3)],
        "store_requests": feed(
            {"kind": "add", "prod_id": 7},
            {"kind": "checkout"},
            session_id=1,
            customerid=1,
        ),
        "account_events": feed({"kind": "top_up", "customerid": 1, "amount": 500}),
        "order_changes": feed(
            {"kind": "status", "orderid": 1, "new_status": "Shipped"}
        ),
    }


def list_scratch_files(spark) -> set[Path]:
    return set(
        Path(urlparse(get_app_checkpoint_dir(spark)).path).glob("rows-*/*.parquet")
    )


@pytest.mark.parametrize("settle", [checkout.settle_orders, streams.stream_settlements])
def test_new_cart_after_checkout_skips_orphan_order_ids(
    spark, make_shop, tables, out_dir, settle
):
    files_before = list_scratch_files(spark)
    settle(spark, make_shop(**tables), out_dir)
    store = load_tables(spark, out_dir)
    assert to_multiset(store["shop_orders"], "orderid", "status") == to_multiset(
        [(1, "Paid"), (3, None)]
    )
    assert len({path.parent for path in list_scratch_files(spark) - files_before}) <= 1


@pytest.mark.parametrize("job", [carts.open_new_carts, streams.stream_new_carts])
def test_new_customer_cart_skips_orphan_order_ids(spark, make_shop, tables, job):
    assert to_multiset(
        job(spark, make_shop(**tables)), "customerid", "orderid"
    ) == to_multiset([(2, 3)])


def test_migration_batch_and_streaming_jobs_chain_on_one_store(
    spark, make_shop, tables, out_dir
):
    migration.migrate_store(spark, make_shop(**tables), out_dir)
    opening_balance = (
        load_tables(spark, out_dir)["customers"]
        .filter("customerid = 1")
        .first()
        .balance
    )
    for job in [
        accounts.top_up_balances,
        carts.edit_saved_carts,
        checkout.settle_orders,
    ] * 2:
        job(spark, out_dir, out_dir)
    assert to_multiset(
        streams.stream_new_carts(spark, out_dir, out_dir), "customerid"
    ) == to_multiset([(2,)])

    store = load_tables(spark, out_dir)
    assert (
        store["customers"].filter("customerid = 1").first().balance
        == opening_balance + 500 - 200
    )
    assert to_multiset(store["inventory"]) == to_multiset([(7, 8, 2, None)])
    assert to_multiset(
        store["shop_orders"], "customerid", "status", "totalamount"
    ) == to_multiset([(1, "Paid", "2.00"), (1, None, "0.00"), (2, None, "0.00")])
    assert dict(inventory.stock_shortfalls(spark, out_dir).dtypes)["stock"] == "int"
    with pytest.raises(ValueError, match="already applied"):
        migration.migrate_store(spark, out_dir, out_dir)


def test_jobs_and_streams_sharing_a_target_lose_no_updates(
    spark, make_shop, tables, out_dir
):
    shop = make_shop(**tables)
    first_result = to_multiset(streams.stream_account_balances(spark, shop, out_dir))
    accounts.top_up_balances(spark, shop, out_dir)
    orders.set_order_status(spark, shop, out_dir)
    assert (
        to_multiset(streams.stream_account_balances(spark, shop, out_dir))
        == first_result
        != to_multiset([])
    )
    assert to_multiset(
        load_tables(spark, out_dir)["customers"], "balance"
    ) == to_multiset([(5500,), (5000,)])
    with pytest.raises(ValueError, match="other changes to customers"):
        accounts.reshape_customers(spark, shop, out_dir)


def test_migration_detects_overwritten_input_file(spark, make_shop, tables, out_dir):
    shop = make_shop(**tables)
    migration.migrate_store(spark, shop, out_dir)
    (path,) = Path(shop).glob("customers.parquet/*")
    pq.write_table(make_arrow_table(SCHEMAS["customers"], [(1,), (2,), (3,)]), path)
    report = migration.migrate_store(spark, shop, out_dir)
    assert report.filter("table_name = 'customers'").first().row_count == 3


def test_registration_leaves_no_sensitive_columns_in_scratch_files(
    spark, make_shop, out_dir
):
    # The account, password and card number are fake test data.
    form = {
        "username": "newcomer",
        "email": "a@b.c",
        "address1": "Here",
        "creditcard": "0" * 16,
    }
    signup = feed(form, kind="signup", password="made-up", confirmation="made-up")
    files_before = list_scratch_files(spark)
    registered_df = accounts.register_customers(
        spark, make_shop(account_events=signup), out_dir
    )
    assert registered_df.count() == 1
    scratch_columns = {
        name
        for path in list_scratch_files(spark) - files_before
        for name in pq.read_schema(path).names
    }
    assert scratch_columns and not scratch_columns & {"password", "creditcard"}
