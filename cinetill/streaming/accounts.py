"""Post top-ups and profile changes to a single stored ledger, from a stream or a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import EVENT_ORDER
from cinetill.operators.accounts import select_balance_events
from cinetill.operators.ledger import post_balance_events
from cinetill.plans.lineage import materialize
from cinetill.plans.narrowing import KeyFilter
from cinetill.schemas import REPLAY_LOG
from cinetill.sources.changes import Change, Update, Upsert
from cinetill.sources.store import Snapshot
from cinetill.streaming.runner import StoreStream
from cinetill.streaming.state import filter_since_oldest_event, drop_processed_events

# The tables holding the ledger entries and each account's state after its latest posting.
LEDGER = "balance_ledger"
STANDINGS = "account_balances"

# These tables record what has already been credited, so a new store must inherit them.
LEDGER_TABLES = (LEDGER, STANDINGS, REPLAY_LOG)


def account_balances(events: DataFrame) -> StoreStream:
    """Maintain the ledger and customer balances. Events may arrive out of order."""
    balance_events = events.filter(F.col("kind").isin("top_up", "profile"))
    columns = [*EVENT_ORDER, "kind", "customerid", "balance", "loyalty", "amount"]
    return StoreStream("account_balances", balance_events.select(columns), book_events)


def book_events(events: DataFrame, store: Snapshot) -> dict[str, Change]:
    """Return the table changes for events that are not yet in the store's ledger.

    Batch and streaming jobs share this function, so each event is applied once whichever delivers
    it. Top-ups credited by a replay are already included in the balance and get no ledger entry.
    """
    new_events = materialize(select_balance_events(events))
    if LEDGER in store:
        new_events = materialize(drop_processed_events(new_events, store[LEDGER]))
    if REPLAY_LOG in store:
        new_events = materialize(
            drop_processed_events(
                new_events, store[REPLAY_LOG].filter("kind = 'top_up'")
            )
        )
    customer_filter = KeyFilter(new_events, "customerid")
    accounts = customer_filter(store["customers"]).selectExpr(
        "customerid", "balance", "0L as event_count"
    )
    recent_entries = None
    if LEDGER in store:
        event_counts = customer_filter(store[STANDINGS]).select(
            "customerid", "event_count"
        )
        accounts = Update(event_counts, "customerid").applied_to(accounts)
        recent_entries = filter_since_oldest_event(store[LEDGER], new_events)
    posting = post_balance_events(new_events, accounts, recent_entries)
    return {
        LEDGER: Upsert(posting.entries, "event_id"),
        STANDINGS: Upsert(posting.accounts, "customerid"),
        "customers": Update(
            posting.accounts.select("customerid", "balance"), "customerid"
        ),
    }
