"""Merge both event feeds into one ordered sequence of replay steps and split it into periods."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import select_distinct_events
from cinetill.operators.guest_carts import CART_EDIT_KINDS, get_carts_at_login
from cinetill.plans.joins import union_all
from cinetill.plans.ordering import number_rows

# A login produces one step per guest cart ``line``; any other event produces a single step.
STEP_KEY = ("feed", "event_id", "line")


def build_storefront_steps(
    requests: DataFrame, account_events: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return deduplicated sign-up, top-up, promotion, cart edit, login and checkout steps."""
    valid_account_events = account_events.filter(
        "kind = 'signup' or customerid is not null"
    )
    account_steps = select_distinct_events(
        valid_account_events,
        ["signup", "top_up", "promo"],
        "kind",
        "customerid",
        "amount",
        "promo",
    )
    cart_steps = select_distinct_events(
        requests.filter("customerid is not null"),
        [*CART_EDIT_KINDS, "checkout"],
        *("kind", "customerid", "prod_id", "quantity", "pay_method"),
    )
    logins = get_carts_at_login(requests, inventory).drop("session_id")
    steps = [
        account_steps.withColumn("feed", F.lit("account_events")),
        cart_steps.withColumn("feed", F.lit("store_requests")),
        logins.withColumns(
            {
                "feed": F.lit("store_requests"),
                "kind": F.lit("login"),
                "line": F.col("prod_id"),
            }
        ),
    ]
    return union_all(steps, fill_missing=True).fillna({"line": 0, "promo": 0})


def iter_periods(steps: DataFrame, days: int) -> Iterator[DataFrame]:
    """Assign each step a sequence number (``turn``) and yield periods of ``days`` calendar days.

    Account events sort first when timestamps tie.
    """
    numbered_steps = number_rows(steps, ["ts", *STEP_KEY], "turn")
    day = F.unix_date(F.col("ts").cast("date"))
    period = F.floor((day - F.lit(numbered_steps.agg(F.min(day)).first()[0])) / days)
    # Yield one period even for empty input, so a replay always writes its output tables.
    for (period_index,) in sorted(
        numbered_steps.select(period).distinct().collect()
    ) or [(0,)]:
        yield numbered_steps.filter(period == period_index)
