"""Guest carts, which are not stored but derived from the requests of anonymous sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import earliest_per_key, select_distinct_events, turn
from cinetill.functions.money import CART_TAX_PERCENT, MONEY_TYPE, line_price, with_tax
from cinetill.operators.inventory import filter_stock_alerts
from cinetill.plans.counters import aggregate_counters
from cinetill.plans.joins import lookup_join

CART_EDIT_KINDS = ("add", "set")
GUEST_LINE_KEY = ("session_id", "prod_id")


def select_guest_edits(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Select guest cart edits that have all required fields and precede any stock-out alert."""
    valid_requests = requests.filter(
        "customerid is null and prod_id is not null"
    ).filter("kind = 'add' or quantity is not null")
    edits = select_distinct_events(
        valid_requests, CART_EDIT_KINDS, *GUEST_LINE_KEY, "kind", "quantity"
    )
    edits_with_alerts = lookup_join(
        edits,
        filter_stock_alerts(inventory).select("prod_id", "empty_date"),
        "prod_id",
        "left",
    )
    return edits_with_alerts.filter("empty_date is null or ts < empty_date").select(
        edits.columns
    )


def to_counter_events(edits: DataFrame) -> DataFrame:
    """Convert cart edits to counter events: "add" increments by one and "set" overwrites."""
    overwrite = F.when(F.col("kind") == "set", F.greatest("quantity", F.lit(0)))
    return edits.withColumns({"overwrite": overwrite, "increase": F.lit(1)})


def aggregate_guest_edits(edits: DataFrame) -> DataFrame:
    """Compute the final ``quantity`` of each cart line, which may be 0."""
    counter_events = to_counter_events(edits)
    quantity = F.coalesce("overwrite", F.lit(0)) + F.col("increase")
    return aggregate_counters(counter_events, GUEST_LINE_KEY).select(
        *GUEST_LINE_KEY, quantity.alias("quantity")
    )


def replay_guest_carts(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Replay guest requests and return the final cart lines."""
    return aggregate_guest_edits(select_guest_edits(requests, inventory)).filter(
        "quantity > 0"
    )


def get_carts_at_login(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return cart lines as of each session's first login, with its customer and event order."""
    login_events = requests.filter("kind = 'login' and customerid is not null")
    first_logins = earliest_per_key(login_events, ["session_id"], "customerid")
    cutoffs = first_logins.select("session_id", turn().alias("login"))
    edits = lookup_join(select_guest_edits(requests, inventory), cutoffs, "session_id")
    cart_lines = aggregate_guest_edits(edits.filter(turn() < F.col("login"))).filter(
        "quantity > 0"
    )
    return lookup_join(cart_lines, first_logins, "session_id")


def price_guest_lines(
    cart_lines: DataFrame,
    products: DataFrame,
    inventory: DataFrame,
    legacy: bool = False,
) -> DataFrame:
    """Add product details and the ``amount`` due (0 if unpriced or under a stock-out alert).

    ``legacy`` reproduces legacy quotes, which truncated unit prices to whole currency units.
    """
    unit_price = F.col("price").cast("bigint") if legacy else F.col("price")
    amount = F.when(
        F.col("empty_date").isNull(), line_price(unit_price, F.col("quantity"))
    )
    product_details = products.join(
        inventory.select("prod_id", "stock", "empty_date"), "prod_id", "left"
    )
    priced_lines = lookup_join(cart_lines, product_details, "prod_id")
    return priced_lines.withColumn(
        "amount", F.coalesce(amount, F.lit(0).cast(MONEY_TYPE))
    )


def quote_guest_carts(
    priced_lines: DataFrame, tax_percent: int = CART_TAX_PERCENT
) -> DataFrame:
    """Total each session's priced lines, before and after tax."""
    totals = priced_lines.groupBy("session_id").agg(
        F.count("*").alias("line_count"), F.sum("amount").cast(MONEY_TYPE).alias("net")
    )
    return totals.withColumn("total", with_tax(F.col("net"), F.lit(tax_percent)))
