"""Customer accounts: profiles, balances and linked account detection."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.draws import uniform_random_int
from cinetill.functions.events import select_distinct_events, latest_per_key
from cinetill.plans.graphs import connected_components
from cinetill.plans.joins import lookup_join, semi_join

# Account fields that a customer can view and edit. Excludes the password.
PROFILE_FIELDS = ("address1", "email", "creditcard", "username", "balance", "loyalty")

# PII columns that the storefront does not use.
PERSONAL_COLUMNS = (
    "firstname",
    "lastname",
    "address2",
    "city",
    "state_code",
    "zip",
    "country",
    "region_code",
    "phone",
    "creditcardtype",
    "creditcardexpiration",
    "age",
    "income",
    "gender",
)


def customer_profiles(
    customers: DataFrame, keys: DataFrame, join_key: str
) -> DataFrame:
    """Return the profiles matching ``keys`` on ``join_key``, either "customerid" or "username"."""
    return semi_join(customers.select("customerid", *PROFILE_FIELDS), keys, join_key)


def reshape_customers(
    customers: DataFrame, drop_columns: Sequence[str] = PERSONAL_COLUMNS
) -> DataFrame:
    """Drop PII columns and initialize ``balance`` and ``loyalty`` to 0 and ``promo`` to null."""
    zero = F.lit(0).cast("bigint")
    defaults = {"balance": zero, "loyalty": zero, "promo": F.lit(None).cast("smallint")}
    return customers.drop(*drop_columns).withColumns(defaults)


def assign_random_balances(
    customers: DataFrame, max_balance: int = 100, seed: int = 0
) -> DataFrame:
    """Assign random balances from 0 to ``max_balance`` cents, deterministic for a given seed."""
    return customers.withColumn(
        "balance", uniform_random_int(F.col("customerid"), max_balance, seed)
    )


def validate_profile_changes(events: DataFrame) -> DataFrame:
    """Deduplicate profile changes and set a rejection ``reason`` if balance or loyalty is null."""
    reason = F.when(F.col("balance").isNull(), "no_balance").when(
        F.col("loyalty").isNull(), "no_loyalty"
    )
    changes = select_distinct_events(events, ["profile"], "customerid", *PROFILE_FIELDS)
    return changes.withColumn("reason", reason)


def update_customers(validated_changes: DataFrame) -> DataFrame:
    """Return each customer's latest valid profile change, which overwrites the whole profile."""
    return latest_per_key(
        validated_changes.filter("reason is null"), ["customerid"], *PROFILE_FIELDS
    ).drop("ts")


def sum_top_ups(events: DataFrame) -> DataFrame:
    """Sum each customer's top-up amounts, in cents, as ``added``."""
    top_ups = select_distinct_events(events, ["top_up"], "customerid", "amount")
    return top_ups.groupBy("customerid").agg(F.sum(_top_up_amount()).alias("added"))


def select_balance_events(events: DataFrame) -> DataFrame:
    """Select events that change a balance: top-ups increase it, profile changes overwrite it."""
    valid_events = events.filter(
        "kind = 'top_up' or (balance is not null and loyalty is not null)"
    )
    update_columns = {
        "overwrite": F.when(F.col("kind") == "profile", F.col("balance")),
        "increase": _top_up_amount(),
    }
    return select_distinct_events(
        valid_events.withColumns(update_columns),
        ["top_up", "profile"],
        "customerid",
        *update_columns
    )


def linked_accounts(customers: DataFrame) -> DataFrame:
    """Group accounts transitively linked by card or email, using the lowest id as ``group_id``.

    Accounts sharing a card or email get an edge to the lowest id among them rather than pairwise
    edges, so the edge count is linear in the accounts. All-zero placeholder cards are ignored.
    """
    email = F.translate("email", ascii_uppercase, ascii_lowercase)
    card = F.when(F.col("creditcard").rlike("[^0]"), F.col("creditcard"))
    identifier_key = ["field", "value"]
    identifiers = (
        customers.select(
            F.col("customerid").alias("high"), card.alias("card"), email.alias("email")
        )
        .unpivot("high", ["card", "email"], *identifier_key)
        .filter("value != ''")
    )
    shared_identifiers = (
        identifiers.groupBy(identifier_key)
        .agg(F.min("high").alias("low"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = (
        lookup_join(identifiers, shared_identifiers, identifier_key)
        .filter("high > low")
        .select("high", "low")
    )

    components = connected_components(edges).toDF("customerid", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    memberships = customers.join(components, "customerid", "left").select(
        "customerid", F.coalesce("group_id", "customerid").alias("group_id")
    )
    with_sizes = lookup_join(memberships, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
    return with_sizes.select("customerid", "group_id", "group_size")


def _top_up_amount() -> Column:
    """Return the top-up amount, treating null or negative as 0 so it never reduces a balance."""
    return F.greatest("amount", F.lit(0))
