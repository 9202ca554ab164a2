"""Jobs that build and query the analytics tables: the sales mart and order status history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.operators import mart, status_history
from cinetill.operators.dimensions import movie_attributes
from cinetill.plans.lineage import temporary_results
from cinetill.plans.sizing import tasks_sized_for
from cinetill.sources.changes import Replace
from cinetill.sources.store import load_tables

SALES = "mart_sales"
SUMMARIES = "mart_summaries"
HISTORY = "order_status_history"


def build_sales_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact table and a cube over month, customer country and genre.

    ``mart_sales`` and ``mart_summaries`` are replaced in one commit. The summaries are partitioned
    by grain, such as "m-g" for month and genre across all countries.
    """
    snapshot = load_tables(spark, data_dir)
    tables = snapshot.read("orderdetail", "shop_orders", "customers", "products")
    sales = mart.sales(*tables, movie_attributes(snapshot))
    with tasks_sized_for(snapshot["orderdetail"]):
        staged = snapshot.branch(out_dir, "build_sales_mart").stage({SALES: sales})
        summaries = mart.build_sales_cube(staged[SALES])
        published = staged.publish(
            {SUMMARIES: Replace(summaries, partition_by=["grain"])}
        )
    return published[SUMMARIES].select(summaries.columns)


def sales_summary(
    spark: SparkSession, mart_dir: str, *, grain: str = "m--"
) -> DataFrame:
    """Read only the summary partition for ``grain`` from a stored sales mart."""
    return load_tables(spark, mart_dir)[SUMMARIES].filter(F.col("grain") == grain)


def order_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each order's status intervals and their durations."""
    snapshot = load_tables(spark, data_dir)
    with temporary_results(spark):
        intervals = status_history.build_status_history(
            *snapshot.read("shop_orders", "order_changes")
        )
        return snapshot.branch(out_dir, "order_status_history").publish(
            {HISTORY: intervals}
        )[HISTORY]


def status_counts_at(
    spark: SparkSession, history_dir: str, *, moment: datetime = datetime.max
) -> DataFrame:
    """Count orders by status as of ``moment`` (default: latest) from the stored history."""
    return status_history.count_statuses_as_of(
        load_tables(spark, history_dir)[HISTORY], moment
    )
