"""Storefront pages for given movies or customers. Tables are filtered by key before joining."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.functions.money import MONEY_SUM_TYPE
from cinetill.operators.carts import cart_contents, select_open_carts
from cinetill.operators.catalogue import build_movie_details
from cinetill.operators.dimensions import movie_attributes
from cinetill.operators.inventory import get_movie_products
from cinetill.operators.orders import build_purchase_history
from cinetill.operators.sales import filter_placed_orders
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize
from cinetill.plans.narrowing import Ids, KeyFilter, filter_by_keys
from cinetill.sources.store import Tables


class MoviePages:
    """Storefront page data for the given movies. Null and unknown ids are ignored."""

    def __init__(self, shop: Tables, movieids: Ids):
        self._shop = shop
        self._own = KeyFilter(movieids, "movieid")

    def details(self) -> DataFrame:
        """Return the title, year, genres and directors of each movie that has a genre."""
        shop, movie_filter = self._shop, self._own
        credits = materialize(movie_filter(shop["credits"]).filter("kind = 'director'"))
        people = filter_by_keys(shop["people"], credits, "personid")
        return build_movie_details(
            movie_filter(shop["movies"]),
            movie_filter(movie_attributes(shop)),
            credits,
            people,
        )

    def editions(self) -> DataFrame:
        """Return the movies' products that have an inventory row, with their stock."""
        products = materialize(self._own(self._shop["products"]))
        return get_movie_products(
            products, filter_by_keys(self._shop["inventory"], products, "prod_id")
        )

    def overview(self) -> DataFrame:
        """Return movie details with a nested array of editions, sorted by product id."""
        edition = F.struct("prod_id", "description", "price", "stock")
        editions_by_movie = (
            self.editions()
            .groupBy("movieid")
            .agg(F.collect_list(edition).alias("editions"))
        )
        editions = F.coalesce(F.sort_array("editions"), F.array()).alias("editions")
        pages = self.details().join(editions_by_movie, "movieid", "left")
        return pages.select(
            "movieid", "title", "year_text", "genres", "directors", editions
        )


class AccountPages:
    """Account page data for the given customers. Null and unknown ids are ignored."""

    def __init__(self, shop: Tables, customerids: Ids):
        customer_filter = KeyFilter(customerids, "customerid")
        self._shop = shop
        self._accounts = customer_filter(shop["customers"])
        existing_ids = self._accounts.select("customerid")
        self._orders = materialize(
            lookup_join(
                customer_filter(shop["shop_orders"]), existing_ids, "customerid"
            )
        )
        self._lines = materialize(
            filter_by_keys(shop["orderdetail"], self._orders, "orderid")
        )
        self._bought = KeyFilter(self._lines, "prod_id")
        self._products = materialize(self._bought(shop["products"]))
        self._movies = filter_by_keys(shop["movies"], self._products, "movieid")

    def cart_lines(self) -> DataFrame:
        """Return ``cart_contents`` for these customers."""
        stock = self._bought(self._shop["inventory"])
        return cart_contents(
            self._orders, self._lines, self._products, stock, self._movies
        )

    def history(self) -> DataFrame:
        """Return these customers' purchase history (see ``build_purchase_history``)."""
        return build_purchase_history(
            self._orders, self._lines, self._products, self._movies
        )

    def overview(self) -> DataFrame:
        """Summarize balance, loyalty, cart and placed orders in one row per customer."""
        carts = select_open_carts(self._orders, "totalamount")
        carts = carts.toDF("customerid", "cart_orderid", "cart_total")
        cart_units = (
            self.cart_lines()
            .groupBy("customerid")
            .agg(F.sum("quantity").alias("cart_units"))
        )
        placed_orders = filter_placed_orders(self._orders)
        recency = F.struct("orderdate", F.bitwise_not("orderid"))
        order_stats = placed_orders.groupBy("customerid").agg(
            F.count("*").alias("order_count"),
            F.sum("totalamount").cast(MONEY_SUM_TYPE).alias("spent"),
            F.max_by("orderid", recency).alias("last_orderid"),
        )
        movie_products = lookup_join(
            self._products, self._movies.select("movieid"), "movieid"
        )
        purchases = lookup_join(
            lookup_join(self._lines, placed_orders, "orderid"),
            movie_products,
            "prod_id",
        )
        movie_counts = purchases.groupBy("customerid").agg(
            F.count_distinct("movieid").alias("movie_count")
        )

        pages = self._accounts.select("customerid", "balance", "loyalty")
        for summary in (carts, cart_units, order_stats, movie_counts):
            pages = pages.join(summary, "customerid", "left")
        pages = pages.fillna(0, ["cart_units", "order_count", "spent", "movie_count"])
        return pages.select(*pages.drop("last_orderid").columns, "last_orderid")
