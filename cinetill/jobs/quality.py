"""Data quality audits and table statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinetill.operators import audits, legacy, statistics
from cinetill.operators.promotions import get_latest_promotions
from cinetill.operators.references import get_declared_foreign_keys
from cinetill.sources import buckets
from cinetill.sources.store import load_tables


def orphan_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return foreign key values with no matching parent, and publish the orphan rows.

    Orphans are written to one table per foreign key, named ``orphans_<table>_<column>``. If bridge
    tables exist, their six foreign keys are also checked.
    """
    snapshot = load_tables(spark, data_dir)
    foreign_keys = get_declared_foreign_keys(snapshot)
    target = snapshot.branch(out_dir, "orphan_rows")
    staged = target.stage({"missing_ids": audits.missing_ids(snapshot, foreign_keys)})
    staged.publish(
        audits.build_orphan_tables(snapshot, staged["missing_ids"], foreign_keys)
    )
    return staged["missing_ids"]


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw tables for duplicate keys, missing usernames and length violations."""
    snapshot = load_tables(spark, data_dir)
    return audits.constraint_violations(
        *snapshot.read("orderdetail", "credits", "movie_attributes", "customers")
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("shop_orders", "orderdetail", "customers"),
    analyze: bool = False,
) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of the given tables.

    ``analyze`` also updates Spark catalog statistics for the bucketed order and line tables.
    """
    snapshot = load_tables(spark, data_dir)
    if analyze:
        for name in buckets.BUCKETED.keys() & set(tables):
            buckets.analyze(snapshot, name)
    return statistics.column_profile({name: snapshot[name] for name in tables})


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and customers with orders per month, by card type and overall."""
    snapshot = load_tables(spark, data_dir)
    return statistics.approx_monthly_reach(
        snapshot["customers"], snapshot["shop_orders"]
    )


def approx_order_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of order totals, for carts and for placed orders."""
    return statistics.approx_order_histograms(
        load_tables(spark, data_dir)["shop_orders"]
    )


def approx_common_values(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (
        "orderdetail.prod_id",
        "shop_orders.customerid",
        "credits.personid",
    ),
) -> DataFrame:
    """Estimate the most frequent IDs in each ``table.column`` to identify skewed join keys."""
    snapshot = load_tables(spark, data_dir)
    column_refs = {name: name.split(".") for name in columns}
    return statistics.approx_common_values(
        {
            name: snapshot[table].select(column)
            for name, (table, column) in column_refs.items()
        }
    )


def audit_legacy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies from the legacy double debit, promotion formula and guest pricing."""
    snapshot = load_tables(spark, data_dir)
    customers, orders, products = snapshot.read("customers", "shop_orders", "products")
    latest_promos = get_latest_promotions(snapshot["account_events"], customers)
    return legacy.find_discrepancies(
        {
            "debit": legacy.compare_checkout_balances(customers, orders),
            "promo": legacy.compare_promotion_amounts(
                latest_promos, orders, snapshot["orderdetail"], products
            ),
            "guest_price": legacy.compare_guest_prices(products),
        }
    )
