"""Product and inventory jobs."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from cinetill.jobs import ACCOUNTING_DATE, sized_by_order_lines
from cinetill.operators import inventory
from cinetill.operators.orders import paid_orders
from cinetill.operators.pages import MoviePages
from cinetill.plans.lineage import materialize
from cinetill.sources.changes import Update
from cinetill.sources.store import load_tables

DEMAND_TABLES = ("shop_orders", "orderdetail", "inventory")


def movie_products(
    spark: SparkSession,
    data_dir: str,
    *,
    movieids: Sequence[int] | DataFrame | None = None
) -> DataFrame:
    """List editions with their price and stock, optionally filtered by ``movieids``."""
    snapshot = load_tables(spark, data_dir)
    if movieids is not None:
        return MoviePages(snapshot, movieids).editions()
    return inventory.get_movie_products(*snapshot.read("products", "inventory"))


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up title, price and stock for all products referenced by storefront requests."""
    snapshot = load_tables(spark, data_dir)
    return inventory.product_lookup(
        *snapshot.read("store_requests", "products", "inventory", "movies")
    )


def alerted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with a stockout alert. Guests cannot add these to a cart."""
    return inventory.get_alerted_products(
        *load_tables(spark, data_dir).read("products", "inventory")
    )


@sized_by_order_lines
def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open cart lines whose quantity exceeds the available stock."""
    return inventory.stock_shortfalls(
        *load_tables(spark, data_dir).read(*DEMAND_TABLES)
    )


@sized_by_order_lines
def oversold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder quantities for products whose total open cart demand exceeds stock."""
    return inventory.oversold_products(
        *load_tables(spark, data_dir).read(*DEMAND_TABLES)
    )


def consume_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduct the quantities of all "Paid" orders from inventory."""
    snapshot = load_tables(spark, data_dir)
    orders, lines, stock = snapshot.read(*DEMAND_TABLES)
    updated_stock = materialize(
        inventory.consume_inventory(paid_orders(orders), lines, stock)
    )
    snapshot.branch(out_dir, "consume_inventory").publish(
        {"inventory": updated_stock.drop("consumed")}
    )
    return updated_stock.select("prod_id", "consumed", "stock", "units_sold")


@sized_by_order_lines
def stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = ACCOUNTING_DATE
) -> DataFrame:
    """Create alerts for products depleted by "Paid" orders, and return existing and new alerts."""
    snapshot = load_tables(spark, data_dir)
    orders, lines, stock = snapshot.read(*DEMAND_TABLES)
    alert_ts = datetime.combine(as_of, time())
    new_alerts = materialize(
        inventory.stockout_alerts(paid_orders(orders), lines, stock, alert_ts)
    )
    alert_update = Update(new_alerts.drop("orderid"), "prod_id")
    published = snapshot.branch(out_dir, "stockout_alerts").publish(
        {"inventory": alert_update}
    )
    alerts = inventory.filter_stock_alerts(published["inventory"]).select(
        "prod_id", "empty_date"
    )
    return alerts.join(new_alerts.select("prod_id", "orderid"), "prod_id", "left")
