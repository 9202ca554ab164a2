"""Jobs that create, update and look up customer accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.jobs import leaves_no_scratch, read_pending_events, with_derived_tables
from cinetill.operators import accounts, signups
from cinetill.operators.accounts import PROFILE_FIELDS
from cinetill.operators.carts import last_orderid
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import temporary_results
from cinetill.sources import copies
from cinetill.sources.changes import Update
from cinetill.sources.store import Snapshot, load_tables
from cinetill.streaming.accounts import (
    LEDGER_TABLES,
    LEDGER,
    account_balances,
    book_events,
)
from cinetill.streaming.runner import read_stream


def validate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each sign-up and report the first rule it fails."""
    snapshot = load_tables(spark, data_dir)
    validated = signups.validate_signups(
        snapshot["account_events"], snapshot["customers"]
    )
    return validated.select("event_id", "username", "valid", "reason")


def taken_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List usernames requested at sign-up that already belong to an existing account."""
    snapshot = load_tables(spark, data_dir)
    signup_events = snapshot["account_events"].filter(F.col("kind") == "signup")
    return signups.taken_usernames(signup_events, snapshot["customers"])


@leaves_no_scratch
def register_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Create an account for each valid sign-up, with a sequential ID, welcome balance and cart."""
    snapshot = load_tables(spark, data_dir)
    max_orderid = last_orderid(*snapshot.read("shop_orders", "orderdetail"))
    registrations = signups.register_customers(
        *snapshot.read("account_events", "customers"), max_orderid, seed
    )
    changes = registrations.changes() | {"rejected_signups": registrations.rejected}
    snapshot.branch(out_dir, "register_customers").publish(changes)
    id_columns = ["event_id", "customerid", "cart_orderid"]
    return registrations.accounts.select(
        *id_columns, "username", "email", "balance", "loyalty"
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up customer profiles by ID for logins and by username for sign-ups."""
    snapshot = load_tables(spark, data_dir)
    lookups = {
        "id": (
            snapshot["store_requests"].filter(F.col("kind") == "login"),
            "customerid",
        ),
        "username": (
            snapshot["account_events"].filter(F.col("kind") == "signup"),
            "username",
        ),
    }
    return union_all(
        accounts.customer_profiles(snapshot["customers"], events, join_key).select(
            F.lit(label).alias("matched_by"), "*"
        )
        for label, (events, join_key) in lookups.items()
    )


def update_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each customer with their latest complete profile change."""
    snapshot = load_tables(spark, data_dir)
    validated = accounts.validate_profile_changes(snapshot["account_events"])
    latest_changes = accounts.update_customers(validated)
    rejected = validated.filter("reason is not null").select(
        "ts", "event_id", "customerid", "reason"
    )
    published = snapshot.branch(out_dir, "update_customers").publish(
        {
            "customers": Update(latest_changes.drop("event_id"), "customerid"),
            "rejected_profile_changes": rejected,
        }
    )
    profiles = published["customers"].select("customerid", *PROFILE_FIELDS)
    return profiles.join(
        latest_changes.select("customerid", "event_id"), "customerid", "left"
    )


def top_up_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Credit all pending top-ups to customer balances.

    Top-ups are recorded in the same ledger that ``stream_account_balances`` uses. ``added`` is the
    sum of the top-ups not previously recorded in ``data_dir``.
    """
    snapshot = load_tables(spark, data_dir)
    published = _apply_top_ups(snapshot, out_dir)
    top_up_totals = accounts.sum_top_ups(
        read_pending_events(snapshot, "account_events", LEDGER)
    )
    credited = (
        published["customers"]
        .join(top_up_totals, "customerid", "left")
        .fillna({"added": 0})
    )
    return credited.select("customerid", "added", "balance")


def balance_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 0
) -> DataFrame:
    """Apply top-ups in batch, then stream the full feed, and return all ledger entries."""
    snapshot = load_tables(spark, data_dir)
    stream = account_balances(read_stream(snapshot, "account_events", files_per_batch))
    return stream.catch_up(_apply_top_ups(snapshot, out_dir))[LEDGER]


def reshape_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Remove personal data from customers and assign each account a random initial balance."""
    snapshot = load_tables(spark, data_dir)
    reshaped = accounts.assign_random_balances(
        accounts.reshape_customers(snapshot["customers"]), seed=seed
    )
    target = with_derived_tables(snapshot.branch(out_dir, "reshape_customers"))
    published = copies.sync(target.stage({"customers": reshaped})).publish({})
    return published["customers"].select("customerid", *PROFILE_FIELDS, "promo")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared cards or emails to detect duplicate sign-ups."""
    return accounts.linked_accounts(load_tables(spark, data_dir)["customers"])


def _apply_top_ups(snapshot: Snapshot, out_dir: str | None) -> Snapshot:
    target = snapshot.resume(out_dir, *LEDGER_TABLES)
    with temporary_results(snapshot.spark):
        return target.publish(
            book_events(snapshot["account_events"].filter("kind = 'top_up'"), target)
        )
