"""Jobs that build storefront movie and account pages and sessionize visitor requests."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cinetill.jobs import leaves_no_scratch
from cinetill.operators import visits
from cinetill.operators.pages import AccountPages, MoviePages
from cinetill.plans.joins import semi_join
from cinetill.plans.lineage import materialize
from cinetill.sources.store import load_tables


def movie_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    movieids: Sequence[int] | int | DataFrame | None = None,
) -> DataFrame:
    """Return pages for the given movies, defaulting to those with products in the request log."""
    snapshot = load_tables(spark, data_dir)
    if movieids is None:
        requested_products = semi_join(
            snapshot["products"], snapshot["store_requests"], "prod_id"
        )
        movieids = materialize(requested_products.select("movieid"))
    return MoviePages(snapshot, movieids).overview()


@leaves_no_scratch
def account_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    customerids: Sequence[int] | int | DataFrame | None = None,
) -> DataFrame:
    """Return account summaries for the given customers, defaulting to those who have logged in.

    Their carts and past orders are published as ``account_cart_lines`` and ``account_history``.
    """
    snapshot = load_tables(spark, data_dir)
    if customerids is None:
        logins = snapshot["store_requests"].filter("kind = 'login'")
        customerids = materialize(logins.select("customerid").distinct())
    pages = AccountPages(snapshot, customerids)
    detail_tables = {
        "account_cart_lines": pages.cart_lines(),
        "account_history": pages.history(),
    }
    snapshot.branch(out_dir, "account_pages").publish(detail_tables)
    return pages.overview()


def storefront_visits(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize the request log and flag visits that reached checkout or abandoned a cart."""
    requests = load_tables(spark, data_dir)["store_requests"]
    return visits.sessionize_visits(requests, timedelta(minutes=gap_minutes))
