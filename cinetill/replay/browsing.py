"""Replay customers with no checkout in a period, using only joins and aggregations.

These customers keep the same cart throughout and consume no stock. They therefore need no till and
are replayed once, after all other customers' sales are final. The output uses the same record
format as a till.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.money import from_cents, to_cents, percent_of
from cinetill.operators.cart_edits import evaluate_edits
from cinetill.operators.inventory import sum_ordered_quantities
from cinetill.plans.joins import lookup_join, union_all
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import BlockWindow
from cinetill.replay.edits import EDIT_KINDS, CUSTOMER_LINE_KEY, edit_outcome
from cinetill.sources.store import Tables


def replay_non_buyers(
    steps: DataFrame,
    edits: DataFrame,
    carts: DataFrame,
    tables: Tables,
    hot_keys: Sequence[int],
) -> DataFrame:
    """Return the "step", "cart", "line" and "account" records for customers with no checkout.

    Top-ups and promotions in ``steps`` must already be compacted. ``edits`` must include the stock
    level at each turn, and ``carts`` holds each customer's open cart, if any.
    """
    non_buyers = materialize(_build_non_buyer_state(steps, carts, tables["customers"]))
    has_cart = F.col("orderid").isNotNull() | (F.col("turn") > F.col("opened"))
    rejection_reason = F.when(
        has_cart, F.when(~F.col("listed"), "unknown_product")
    ).otherwise("no_cart")
    active_carts = non_buyers.select("customerid", "orderid", "opened", "promotion")
    edits = lookup_join(edits, active_carts, "customerid").withColumn(
        "obstacle", rejection_reason
    )
    evaluated = materialize(
        _evaluate_line_edits(edits, carts, tables["orderdetail"], hot_keys)
    )

    account_steps = lookup_join(
        steps.filter(~F.col("kind").isin(*EDIT_KINDS)), non_buyers, "customerid"
    )
    account_outcome = F.when(
        F.col("turn") >= F.col("member_since"), "applied"
    ).otherwise("unknown_customer")
    step_outcomes = [account_steps.withColumn("outcome", account_outcome), evaluated]
    records = {
        "step": union_all(
            df.select("customerid", "turn", "outcome") for df in step_outcomes
        ),
        "cart": non_buyers.selectExpr(
            "customerid", "opened", "opened as turn"
        ).dropna(),
        "line": _price_written_lines(evaluated),
        "account": non_buyers.filter("member_since is not null").select(
            "customerid", "balance", "loyalty", "promotion.promo"
        ),
    }
    tagged = (
        df.withColumn("record", F.lit(record_type))
        for record_type, df in records.items()
    )
    return union_all(tagged, fill_missing=True)


def _build_non_buyer_state(
    steps: DataFrame, carts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's cart, closing balances and latest ``promotion``.

    ``opened`` is the sign-up turn. Earlier steps are ignored, and later ones have already been
    compacted into one top-up and one promotion.
    """

    def get_latest(kind: str, value_col: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.struct("turn", value_col))).alias(
            kind
        )

    member_since = F.coalesce("signup.turn", F.when(F.col("balance").isNotNull(), 0))
    top_up, promotion = (
        F.when(F.col(f"{kind}.turn") > member_since, F.col(kind))
        for kind in ("top_up", "promo")
    )
    balance = F.coalesce("signup.amount", "balance") + F.coalesce(
        top_up["amount"], F.lit(0)
    )
    return (
        steps.groupBy("customerid")
        .agg(
            get_latest("signup", "amount"),
            get_latest("top_up", "amount"),
            get_latest("promo", "promo"),
        )
        .join(
            customers.select("customerid", "balance", "loyalty"), "customerid", "left"
        )
        .join(carts.select("customerid", "orderid"), "customerid", "left")
        .select(
            "customerid",
            "orderid",
            F.col("signup.turn").alias("opened"),
            member_since.alias("member_since"),
            balance.alias("balance"),
            F.coalesce("loyalty", F.lit(0)).alias("loyalty"),
            promotion.alias("promotion"),
        )
    )


def _evaluate_line_edits(
    edits: DataFrame, carts: DataFrame, lines: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Evaluate all edits to a line as one sequence, even if stock decreases between them.

    Stock never increases, so once an add is rejected, so are all adds until the next overwrite.
    Each edit's own stock level therefore determines whether it is written and, if so, the resulting
    quantity. Edits with a rejection reason (``obstacle``) are partitioned separately and never written.
    """
    saved_quantities = sum_ordered_quantities(carts, lines, "customerid").selectExpr(
        *CUSTOMER_LINE_KEY, "quantity as saved"
    )
    edits = lookup_join(edits, saved_quantities, CUSTOMER_LINE_KEY, "left").fillna(
        {"saved": 0}
    )
    edits = edits.withColumn("possible", F.col("obstacle").isNull())
    return evaluate_edits(
        edits, BlockWindow([*CUSTOMER_LINE_KEY, "possible"], ["turn"], hot_keys)
    ).select(
        *CUSTOMER_LINE_KEY,
        *("turn", "orderid", "opened", "amount", "promotion", "after"),
        (F.col("possible") & F.col("written")).alias("written"),
        F.coalesce("obstacle", edit_outcome()).alias("outcome"),
    )


def _price_written_lines(evaluated: DataFrame) -> DataFrame:
    """Price each line as of its latest write, applying the promotion only if it came later."""
    lines = evaluated.filter("written").groupBy(
        *CUSTOMER_LINE_KEY, "orderid", "opened", "amount", "promotion"
    )
    total_cents = F.col("amount") * F.col("quantity")
    discounted = to_cents(
        percent_of(from_cents(total_cents), 100 - F.col("promotion.promo").cast("int"))
    )
    price = F.when(F.col("turn") < F.col("promotion.turn"), discounted).otherwise(
        total_cents
    )
    latest = lines.agg(
        F.max("turn").alias("turn"), F.max_by("after", "turn").alias("quantity")
    )
    return latest.select(
        *CUSTOMER_LINE_KEY,
        "orderid",
        F.when(F.col("orderid").isNull(), F.col("opened")).alias("opened"),
        "quantity",
        price.alias("price"),
    )
