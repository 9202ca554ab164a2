"""Compact a customer's cart edits into runs, so that only checkouts and promotions are sequential.

A run is all edits to one product between a customer's consecutive sign-ups, promotions or
checkouts, while the product's stock is unchanged. These edits all apply to the same cart, so a till
can compute their effect on any initial quantity from a few aggregates. The till reports that
initial quantity, from which each individual edit's outcome is derived.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.money import to_cents
from cinetill.operators.cart_edits import evaluate_edits
from cinetill.plans.joins import lookup_join, union_all
from cinetill.plans.ordering import BlockWindow

EDIT_KINDS = ("add", "set", "login")
CUSTOMER_LINE_KEY = ["customerid", "prod_id"]

_RUN_KEY = [*CUSTOMER_LINE_KEY, "since"]
_EDIT_COLUMNS = [
    *_RUN_KEY,
    "turn",
    "kind",
    "quantity",
    "stock",
    "listed",
    "amount",
    "buys",
]


def with_segment_start(steps: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Add ``since``, the turn of the customer's previous sign-up, promotion or checkout."""
    boundary_turn = F.when(~F.col("kind").isin(*EDIT_KINDS, "top_up"), F.col("turn"))
    window = BlockWindow(["customerid"], ["turn"], hot_keys)
    segmented = window.preceding(window.cut(steps), maxima={"since": boundary_turn})
    return segmented.select(*steps.columns, "since").fillna({"since": 0})


def select_edits_with_runs(steps: DataFrame) -> DataFrame:
    """Select cart edits, keying runs by segment start (``since``) and assuming constant stock.

    Edits to unknown products have no effect, so they share runs with a negative ``since``.
    """
    is_listed = F.col("listed").isNotNull()
    segment_start = F.col("since")
    derived_cols = {
        "since": F.when(is_listed, segment_start).otherwise(-1 - segment_start),
        "prod_id": F.when(is_listed, F.col("prod_id")).otherwise(0),
        "listed": is_listed,
        "amount": to_cents(F.col("list_price")),
    }
    return (
        steps.filter(F.col("kind").isin(*EDIT_KINDS))
        .withColumns(derived_cols)
        .select(_EDIT_COLUMNS)
    )


def with_stock_updates(
    edits: DataFrame, stock_updates: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Start a new run with the reduced stock level at each of a customer's stock updates."""
    window = BlockWindow(CUSTOMER_LINE_KEY, ["turn", "kind"], hot_keys)
    updates = stock_updates.filter("prod_id is not null").select(
        *CUSTOMER_LINE_KEY, "turn", "kind", "quantity"
    )
    combined = union_all([edits, updates], fill_missing=True)
    is_stock_update = F.col("kind") == "stock"
    update = F.when(is_stock_update, F.struct("turn", "quantity"))
    latest_update = F.when(F.col("listed"), F.col("sale"))
    with_stock = window.preceding(
        window.cut(combined), maxima={"sale": update}
    ).withColumns(
        {
            "since": F.greatest("since", latest_update["turn"]),
            "stock": F.coalesce(latest_update["quantity"], "stock"),
        }
    )
    return with_stock.filter(~is_stock_update).select(_EDIT_COLUMNS)


def aggregate_runs(edits: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Aggregate each run into one till entry at the turn of its last edit.

    Only the last reset (a removal, or a login's quantity) and the last set after it are needed,
    along with the number of adds between the two and after both.
    """
    turn, quantity = F.col("turn"), F.col("quantity")
    is_add, is_set, is_login = (F.col("kind") == kind for kind in EDIT_KINDS)
    is_reset = (is_login & _in_stock(quantity)) | (is_set & (quantity == 0))
    is_overwrite = is_reset | (is_set & (quantity > 0) & _in_stock(quantity))
    can_insert_line = (is_login & _in_stock(quantity)) | (is_add & _in_stock(F.lit(1)))

    def get_latest(condition: Column, value_col: str) -> Column:
        return F.max_by(value_col, F.when(condition, turn))

    reset_turn, overwrite_turn, adds_before_reset, adds_before_overwrite = (
        F.coalesce(F.max(F.when(condition, F.col(value_col))), F.lit(0))
        for value_col in ("turn", "adds")
        for condition in (is_reset, is_overwrite)
    )
    window = BlockWindow(_RUN_KEY, ["turn"], hot_keys)
    with_add_counts = window.preceding(
        window.cut(edits), sums={"adds": is_add.cast("int")}
    )
    return with_add_counts.groupBy(*_RUN_KEY, "listed", "amount").agg(
        F.lit("edits").alias("kind"),
        F.max(turn).alias("turn"),
        get_latest(is_reset, "quantity").alias("reset_to"),
        (adds_before_overwrite - adds_before_reset).alias("adds_before"),
        F.when(overwrite_turn > reset_turn, get_latest(is_overwrite, "quantity")).alias(
            "quantity"
        ),
        (F.count_if(is_add) - adds_before_overwrite).alias("adds_after"),
        F.bool_or(can_insert_line).alias("enters"),
    )


def edit_outcomes(
    edits: DataFrame, records: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Return the ``outcome`` for each edit's ``turn``, derived from the tills' run records."""
    runs = records.filter("record = 'run'").selectExpr(
        *_RUN_KEY, "outcome", "quantity as saved"
    )
    evaluated = evaluate_edits(
        lookup_join(edits, runs, _RUN_KEY), BlockWindow(_RUN_KEY, ["turn"], hot_keys)
    )
    outcome = F.coalesce("outcome", edit_outcome()).alias("outcome")
    return evaluated.select("turn", "customerid", outcome)


def edit_outcome() -> Column:
    """Return the outcome label for an edit processed by ``evaluate_edits``."""
    return F.coalesce(
        "reason", F.when(F.col("written"), "applied").otherwise("ignored")
    )


def _in_stock(quantity: Column) -> Column:
    return F.col("stock").isNull() | (quantity <= F.col("stock"))
