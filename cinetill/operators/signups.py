"""Sign-up validation and account creation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.draws import uniform_random_int
from cinetill.functions.events import EVENT_ORDER, select_distinct_events, turn
from cinetill.operators.carts import build_empty_carts
from cinetill.plans.joins import lookup_join, semi_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import get_max_id, number_rows
from cinetill.sources.changes import Append, Change

# The regex that each form field must match in full.
FIELD_FORMATS = {
    "username": r"[A-Za-z0-9]{6,}",
    "email": r"[A-Za-z0-9_]+@[A-Za-z0-9_]+\.[a-z]+",
    "address1": r"[^\n]{1,50}",
    "creditcard": r"[0-9]{16}",
}

ACCOUNT_FIELDS = (*FIELD_FORMATS, "password")

# Maximum welcome balance for a new account, in whole currency units.
MAX_WELCOME_UNITS = 100


@dataclass(frozen=True)
class RegistrationResult:
    """The new ``accounts``, each with a ``cart_orderid``, and the ``rejected`` sign-ups."""

    accounts: DataFrame
    rejected: DataFrame

    def changes(self) -> dict[str, Change]:
        """Return the appends for the new customers and their empty carts, keyed by table name."""
        customers = self.accounts.select(
            "customerid", *ACCOUNT_FIELDS, "balance", "loyalty"
        )
        carts = build_empty_carts(
            self.accounts.withColumnRenamed("cart_orderid", "orderid"), F.col("ts")
        )
        return {"customers": Append(customers), "shop_orders": Append(carts)}


def taken_usernames(candidates: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct candidate usernames that are already registered (case-sensitive)."""
    return semi_join(customers.select("username").distinct(), candidates, "username")


def validate_signups(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate and validate sign-ups, setting ``reason`` to the first rule that fails.

    A username is taken if an existing account or an earlier valid sign-up uses it.
    """
    signups = select_distinct_events(
        events, ["signup"], *ACCOUNT_FIELDS, "confirmation"
    )
    passwords_match = (F.col("password") == F.col("confirmation")).eqNullSafe(True)
    field_error = (
        F.when(_is_malformed("email"), "email")
        .when(_is_malformed("address1"), "address")
        .when(_is_malformed("creditcard"), "card")
        .when(~passwords_match, "password")
    )
    well_formed = signups.filter(~_is_malformed("username") & field_error.isNull())
    username_claims = (
        well_formed.select("username", turn().alias("claim"))
        .unionByName(customers.select("username"), allowMissingColumns=True)
        .groupBy("username")
        .agg(
            F.bool_or(F.col("claim").isNull()).alias("has_account"),
            F.min("claim").alias("claim"),
        )
    )
    reason = (
        F.when(_is_malformed("username"), "username")
        .when(F.col("has_account") | (F.col("claim") < turn()), "taken")
        .otherwise(field_error)
    )
    return lookup_join(signups, username_claims, "username", "left").select(
        *signups.columns, reason.isNull().alias("valid"), reason.alias("reason")
    )


def register_customers(
    events: DataFrame, customers: DataFrame, last_orderid: int, seed: int = 0
) -> RegistrationResult:
    """Create an account per valid sign-up, with sequential ids and a random welcome balance."""
    validated = materialize(validate_signups(events, customers).drop("confirmation"))
    row_number = F.col("number")
    accounts = number_rows(validated.filter("valid"), EVENT_ORDER, "number").select(
        *EVENT_ORDER,
        (row_number + get_max_id(customers, "customerid")).alias("customerid"),
        (row_number + last_orderid).alias("cart_orderid"),
        *ACCOUNT_FIELDS,
        (uniform_random_int(F.col("event_id"), MAX_WELCOME_UNITS, seed) * 100).alias(
            "balance"
        ),
        F.lit(0).cast("bigint").alias("loyalty"),
    )
    rejected = validated.filter("not valid").select(*EVENT_ORDER, "username", "reason")
    return RegistrationResult(accounts, rejected)


def _is_malformed(field: str) -> Column:
    return ~F.col(field).rlike(rf"\A{FIELD_FORMATS[field]}\z").eqNullSafe(True)
