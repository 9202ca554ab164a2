"""Checkout processing: validating funds, allocating stock and charging customers.

A cart is paid entirely from the balance or entirely from loyalty points, both measured in cents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.functions.events import (
    EVENT_ORDER,
    earliest_per_key,
    select_distinct_events,
    latest_per_key,
    turn,
)
from cinetill.functions.money import to_cents, points_earned
from cinetill.operators.carts import build_empty_carts, select_open_carts
from cinetill.operators.inventory import apply_stock_consumption, sum_ordered_quantities
from cinetill.operators.orders import PAID
from cinetill.plans.allocation import find_unfulfillable_orders
from cinetill.plans.joins import lookup_join, semi_join
from cinetill.plans.lineage import materialize
from cinetill.plans.ordering import number_rows
from cinetill.sources.changes import Change, Update, Upsert

# The payment method that debits loyalty points; any other value debits the balance.
USE_POINTS = "use_points"


@dataclass(frozen=True)
class CheckoutResult:
    """The ``outcomes`` of checkout requests and the updated ``inventory`` rows of sold products."""

    outcomes: DataFrame
    inventory: DataFrame

    @property
    def payments(self) -> DataFrame:
        return self.outcomes.filter("outcome = 'paid'").drop("outcome")

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.filter("outcome != 'paid'").select(
            *EVENT_ORDER, "customerid", "orderid", F.col("outcome").alias("reason")
        )

    def changes(self, orders: DataFrame, last_orderid: int) -> dict[str, Change]:
        """Build the table updates and upserts for the payments, with a new cart for each payer.

        ``orders`` must contain the paid carts. New cart ids start after ``last_orderid``.
        """
        paid_orders = orders.join(self.payments, "orderid", "left_semi").withColumn(
            "status", F.lit(PAID)
        )
        payers = number_rows(
            self.payments.select("customerid", *EVENT_ORDER), EVENT_ORDER, "n"
        )
        new_carts = build_empty_carts(
            payers.withColumn("orderid", last_orderid + payers.n), payers.ts
        )
        updated_funds = self.payments.select("customerid", "balance", "loyalty")
        return {
            "shop_orders": Upsert(paid_orders.unionByName(new_carts), "orderid"),
            "inventory": Update(self.inventory.drop("paid_orders"), "prod_id"),
            "customers": Update(updated_funds, "customerid"),
        }


def authorize_checkouts(
    requests: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Validate each checkout request independently, adding its ``cost`` and ``remaining`` funds.

    ``reason`` is "no_cart", "empty" (no cart line has an inventory row), "no_funds" or null.
    """
    cart_ids = orders.filter(F.col("status").isNull()).select("orderid")
    cart_lines = lookup_join(
        lines.filter("quantity > 0"), cart_ids, "orderid", "left_semi"
    )
    stocked_lines = lookup_join(
        cart_lines, inventory.select("prod_id"), "prod_id", "left_semi"
    )
    return _authorize(requests, customers, orders, stocked_lines)


def settle_orders(
    requests: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    inventory: DataFrame,
) -> CheckoutResult:
    """Settle checkout requests as if processed sequentially; each order is all-or-nothing.

    Funds are unchanged until a cart is paid and stock only decreases, so only a cart's first
    approved request can succeed. Stock is allocated to those requests in event order. The outcome
    is "paid", "no_stock" or a rejection reason from ``authorize_checkouts``. Requests for an
    already paid cart are rejected as "empty".
    """
    checkouts = requests.filter(F.col("kind") == "checkout")
    carts = semi_join(orders.filter(F.col("status").isNull()), checkouts, "customerid")
    stock_levels = inventory.select("prod_id", "stock")
    demand = materialize(
        lookup_join(sum_ordered_quantities(carts, lines), stock_levels, "prod_id")
    )
    authorizations = materialize(_authorize(requests, customers, orders, demand))
    first_approved = earliest_per_key(authorizations.filter("approved"), ["orderid"])
    unfulfillable = find_unfulfillable_orders(
        lookup_join(demand.dropna(subset="stock"), first_approved, "orderid")
    )
    payments = first_approved.join(unfulfillable, "orderid", "left_anti").select(
        "orderid", turn().alias("paid")
    )

    is_payment = turn() == F.col("paid")
    outcome = (
        F.when(is_payment, "paid")
        .when(turn() > F.col("paid"), "empty")
        .otherwise(F.coalesce("reason", F.lit("no_stock")))
    )
    updated_funds = _funds_after_payment(
        F.col("cost"), points_earned(F.col("totalamount"))
    )
    outcomes = materialize(
        lookup_join(authorizations, payments, "orderid", "left").select(
            *EVENT_ORDER,
            "customerid",
            "orderid",
            outcome.alias("outcome"),
            *(
                F.when(is_payment, value).alias(name)
                for name, value in updated_funds.items()
            ),
        )
    )
    sales = lookup_join(
        demand, outcomes.filter("outcome = 'paid'").select("orderid", "ts"), "orderid"
    )
    return CheckoutResult(outcomes, apply_sales_to_inventory(sales, inventory))


def apply_sales_to_inventory(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Apply validated sales, one row per order and product, and return the changed inventory rows.

    The sale that reduces stock to 0 raises a stock-out alert at its ``ts``, unless one exists.
    Validated sales leave stock between 0 and its prior value, so it keeps its original data type.
    """
    per_product = sales.groupBy("prod_id").agg(
        F.sum("quantity").alias("consumed"),
        F.count("*").alias("paid_orders"),
        F.max("ts").alias("last_sale"),
    )
    alert_ts = F.coalesce("empty_date", F.when(F.col("stock") == 0, F.col("last_sale")))
    stock = F.col("stock").cast(inventory.schema["stock"].dataType)
    updated = apply_stock_consumption(inventory.join(per_product, "prod_id"))
    return updated.select(
        "prod_id", stock, "units_sold", alert_ts.alias("empty_date"), "paid_orders"
    )


def charge_customers(
    paid_orders: DataFrame,
    customers: DataFrame,
    requests: DataFrame,
    legacy: bool = False,
) -> DataFrame:
    """Debit paid orders using each customer's latest payment method, and credit earned points.

    Funds are not validated. ``legacy`` reproduces the legacy accounting, which also deducted each
    total from the balance a second time, treating its whole currency units as cents.
    """
    total = F.col("totalamount")
    charges = (
        paid_orders.filter(total.isNotNull())
        .groupBy("customerid")
        .agg(
            F.sum(to_cents(total)).alias("charged"),
            F.sum(points_earned(total)).alias("earned"),
            F.sum(F.floor((to_cents(total) + 49) / 100)).alias("whole_units"),
        )
    )
    checkouts = requests.filter(F.col("kind") == "checkout")
    payment_methods = latest_per_key(checkouts, ["customerid"], "pay_method")
    updated_funds = _funds_after_payment(F.col("charged"), F.col("earned"))
    if legacy:
        updated_funds["balance"] -= F.col("whole_units")
    return (
        customers.join(charges, "customerid")
        .join(payment_methods, "customerid", "left")
        .withColumns(updated_funds)
        .select("customerid", "charged", "earned", "balance", "loyalty")
    )


def uses_points() -> Column:
    """Return a predicate that is true when a request's ``pay_method`` is loyalty points."""
    return F.col("pay_method").eqNullSafe(USE_POINTS)


def _authorize(
    requests: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    stocked_lines: DataFrame,
) -> DataFrame:
    checkouts = select_distinct_events(
        requests, ["checkout"], "customerid", "pay_method"
    )
    non_empty_carts = stocked_lines.selectExpr("orderid", "true as filled").distinct()
    carts = (
        select_open_carts(orders, "totalamount")
        .join(customers.select("customerid", "balance", "loyalty"), "customerid")
        .join(non_empty_carts, "orderid", "left")
    )
    cost = to_cents(F.col("totalamount"))
    remaining = (
        F.when(uses_points(), F.col("loyalty")).otherwise(F.col("balance")) - cost
    )
    reason = (
        F.when(F.col("orderid").isNull(), "no_cart")
        .when(F.col("filled").isNull(), "empty")
        .when(remaining.isNull() | (remaining < 0), "no_funds")
    )
    result_columns = {
        "approved": reason.isNull(),
        "reason": reason,
        "cost": cost,
        "remaining": remaining,
    }
    return (
        lookup_join(checkouts, carts, "customerid", "left")
        .withColumns(result_columns)
        .drop("filled")
    )


def _funds_after_payment(cost: Column, earned_points: Column) -> dict[str, Column]:
    redeemed_points = F.when(uses_points(), cost).otherwise(0)
    return {
        "balance": F.col("balance") - (cost - redeemed_points),
        "loyalty": F.col("loyalty") - redeemed_points + earned_points,
    }
