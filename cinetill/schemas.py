"""Schemas, primary keys and foreign keys of the shop's tables.

Only primary keys and event ids are trusted. Any other value may be null, order lines and credits may
have duplicates, events may be delivered twice, and a foreign key may reference a missing row.
"""

from typing import NamedTuple

# State tables in dependency order, parents before children.
STATE_TABLE_SCHEMAS = {
    "customers": (
        "customerid bigint, firstname string, lastname string, address1 string, "
        "address2 string, city string, state_code string, zip string, country string, "
        "region_code string, email string, phone string, creditcardtype string, "
        "creditcard string, creditcardexpiration string, username string, password string, "
        "age int, income int, gender string, balance bigint, loyalty bigint"
    ),
    "movies": "movieid bigint, movietitle string, year_text string, catalogue string",
    "people": "personid bigint, person_name string",
    "products": "prod_id bigint, movieid bigint, price decimal(18,2), description string",
    "shop_orders": (
        "orderid bigint, orderdate date, customerid bigint, netamount decimal(18,2), "
        "tax decimal(5,2), totalamount decimal(18,2), status string"
    ),
    "orderdetail": "orderid bigint, prod_id bigint, price decimal(18,2), quantity int",
    "inventory": "prod_id bigint, stock int, units_sold int, empty_date timestamp_ntz",
    "credits": "movieid bigint, personid bigint, kind string, character_name string",
    "movie_attributes": "movieid bigint, kind string, attr_value string, extrainformation string",
}

# Event feeds. Events are applied in (ts, event_id) order; ``kind`` determines which columns apply.
FEED_SCHEMAS = {
    "store_requests": (
        "event_id bigint, ts timestamp_ntz, session_id bigint, kind string, customerid bigint, "
        "prod_id bigint, quantity int, pay_method string, search_text string, genres array<string>"
    ),
    "account_events": (
        "event_id bigint, ts timestamp_ntz, kind string, customerid bigint, username string, "
        "email string, address1 string, creditcard string, password string, "
        "confirmation string, balance bigint, loyalty bigint, amount bigint, promo smallint"
    ),
    "order_changes": (
        "event_id bigint, ts timestamp_ntz, kind string, orderid bigint, prod_id bigint, "
        "old_price decimal(18,2), old_quantity int, new_price decimal(18,2), new_quantity int, "
        "new_status string"
    ),
}

SCHEMAS = STATE_TABLE_SCHEMAS | FEED_SCHEMAS

# A normalised catalogue has a surrogate-keyed dimension and a bridge table per movie attribute kind.
ATTRIBUTE_TABLES = {
    "genre": ("genres", "genremovies"),
    "language": ("languages", "languagemovies"),
    "country": ("countries", "countrymovies"),
}

# Records the outcome of every replayed event. Its rows prevent events from being applied twice, so
# a deletion keeps the rows and only clears their ids.
REPLAY_LOG = "replay_log"

PRIMARY_KEYS = {
    "customers": "customerid",
    "movies": "movieid",
    "people": "personid",
    "products": "prod_id",
    "shop_orders": "orderid",
    "inventory": "prod_id",
    **{dimension: f"{kind}id" for kind, (dimension, _) in ATTRIBUTE_TABLES.items()},
}

LINE_KEY = ("orderid", "prod_id")


class ForeignKey(NamedTuple):
    """A reference from ``child.column`` to the ``parent`` column of the same name.

    An enforced key quarantines orphans during migration and cascades deletes to the child table.
    """

    child: str
    column: str
    parent: str
    enforced: bool = True

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


FOREIGN_KEYS = (
    # Deleting a movie does not cascade to its products, so catalogue cleanup never deletes sales.
    ForeignKey("products", "movieid", "movies", enforced=False),
    ForeignKey("shop_orders", "customerid", "customers"),
    ForeignKey("orderdetail", "orderid", "shop_orders"),
    ForeignKey("orderdetail", "prod_id", "products"),
    ForeignKey("inventory", "prod_id", "products"),
    ForeignKey("credits", "movieid", "movies"),
    ForeignKey("credits", "personid", "people"),
    ForeignKey("movie_attributes", "movieid", "movies"),
)

BRIDGE_KEYS = tuple(
    ForeignKey(bridge, PRIMARY_KEYS[parent], parent)
    for dimension, bridge in ATTRIBUTE_TABLES.values()
    for parent in ("movies", dimension)
)
