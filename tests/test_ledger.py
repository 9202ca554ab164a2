"""Tests that the ledger and balances are independent of ingestion path and event arrival order."""

from random import Random

import pytest

from cinetill.jobs import accounts, expected_sql, replay, streams
from cinetill.sources.changes import Update
from cinetill.sources.store import load_tables
from tests.support import add_parquet_file, to_multiset, feed, run_sql

ENTRY_COLUMNS = ("event_id", "entry_no", "delta", "balance")


def customers(*balances: int) -> list[dict]:
    return [
        {"customerid": n, "balance": balance} for n, balance in enumerate(balances, 1)
    ]


@pytest.mark.parametrize("batch_first", [True, False])
def test_top_up_is_applied_once_across_batch_and_streaming(
    spark, make_shop, out_dir, batch_first
):
    top_up = feed({"kind": "top_up", "customerid": 1, "amount": 500})
    shop = make_shop(customers=customers(0), account_events=top_up)
    jobs = [accounts.top_up_balances, streams.stream_account_balances]
    first, second = jobs if batch_first else jobs[::-1]
    for job, *paths in [
        (first, shop, out_dir),
        (second, shop, out_dir),
        (second, out_dir),
    ]:
        assert to_multiset(job(spark, *paths), "balance") == to_multiset([(500,)])
    store = load_tables(spark, out_dir)
    assert to_multiset(store["balance_ledger"], *ENTRY_COLUMNS) == to_multiset(
        [(1, 1, 500, 500)]
    )
    assert to_multiset(store["customers"], "balance") == to_multiset([(500,)])


@pytest.mark.parametrize("replay_first", [True, False])
def test_top_up_is_applied_once_across_replay_and_ledger(
    spark, make_shop, out_dir, replay_first
):
    top_up = feed({"kind": "top_up", "customerid": 1, "amount": 500})
    shop = make_shop(customers=customers(0), account_events=top_up)
    jobs = [replay.replay_storefront, accounts.top_up_balances]
    for job in jobs if replay_first else jobs[::-1]:
        assert to_multiset(job(spark, shop, out_dir), "balance") == to_multiset(
            [(500,)]
        )


def test_late_events_renumber_entries_and_preserve_intervening_debit(
    spark, make_shop, out_dir, frame
):
    first_top_up, balance_overwrite, middle_top_up, last_top_up = feed(
        {"kind": "top_up", "amount": 7},
        {"kind": "profile", "balance": 1000, "loyalty": 0},
        {"kind": "top_up", "amount": 50},
        {"kind": "top_up", "amount": 5},
        customerid=1,
    )
    shop = make_shop(customers=customers(100), account_events=[middle_top_up])
    accounts.top_up_balances(spark, shop, out_dir)
    debited_df = frame("customerid bigint, balance bigint", [(1, 150 - 30)])
    load_tables(spark, out_dir).publish({"customers": Update(debited_df, "customerid")})
    for batch, expected_balance in [
        ([last_top_up], 125),
        ([balance_overwrite, first_top_up, last_top_up], 1025),
    ]:
        add_parquet_file(shop, "account_events", batch)
        assert (
            streams.stream_account_balances(spark, shop, out_dir).first().balance
            == expected_balance
        )
    assert to_multiset(
        load_tables(spark, out_dir)["balance_ledger"], *ENTRY_COLUMNS
    ) == to_multiset(
        [(1, 1, 7, 107), (2, 2, 893, 1000), (3, 3, 50, 1050), (4, 4, 5, 1025)]
    )


def test_skewed_out_of_order_batches_match_sql(
    spark, make_shop, out_dir, many_partitions, stopped
):
    rng = Random(1)
    events = feed(
        *(
            {
                "kind": rng.choice(["top_up"] * 30 + ["profile"]),
                "customerid": rng.choice([1, 1, 1, 2, 3, None]),
                "amount": rng.choice([None, -5, rng.randrange(99)]),
                "balance": rng.choice([None, rng.randrange(999)]),
            }
            for _ in range(900)
        ),
        loyalty=0,
    )
    rng.shuffle(events)
    shop = make_shop(customers=customers(10, -20), account_events=events[:500])
    add_parquet_file(shop, "account_events", events[400:])
    with stopped():
        accounts.top_up_balances(spark, shop, out_dir)
    ledger = accounts.balance_ledger(spark, shop, out_dir, files_per_batch=1)
    expected = run_sql(shop, expected_sql("balance_ledger"))
    assert to_multiset(ledger) == to_multiset(expected.fetchall())
    assert to_multiset(
        load_tables(spark, out_dir)["customers"], "customerid", "balance"
    ) == to_multiset(
        expected.aggregate("customerid, arg_max(balance, entry_no)").fetchall()
    )
