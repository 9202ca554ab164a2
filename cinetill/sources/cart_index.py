"""A secondary index for looking up customers' open carts without a full scan of the orders.

Orders are sorted by ``orderid``, so a customer filter cannot skip any files. The index stores
``customerid, orderid`` for open carts, clustered by customer. A stream reads the few index row
groups for its customers, then only the order row groups that contain the matching ids.

Streams update the index incrementally. It is rebuilt if any other job changes the orders.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.lineage import materialize
from cinetill.plans.narrowing import KeyFilter
from cinetill.sources.changes import TOMBSTONE_COLUMN, Append, Change, Update, Upsert
from cinetill.sources.files import get_size_bytes
from cinetill.sources.origins import (
    is_copy_of_version,
    get_table_version,
    with_provenance,
)
from cinetill.sources.store import Snapshot

CART_INDEX_TABLE = "carts_by_customer"

_INDEX_KEY = ["customerid", "orderid"]


def with_cart_index(
    store: Snapshot, name: str = CART_INDEX_TABLE, of: Snapshot | None = None
) -> Snapshot:
    """Stage a cart index for snapshot ``of`` (default: ``store``) if it is missing or stale."""
    source = store if of is None else of
    version = get_table_version(source, "shop_orders")
    if is_copy_of_version(store, name, version):
        return store
    if name != CART_INDEX_TABLE and version == get_table_version(store, "shop_orders"):
        store = with_cart_index(store)
    if is_copy_of_version(store, CART_INDEX_TABLE, version):
        store = replace(
            store, tables={**store.tables, name: store.tables[CART_INDEX_TABLE]}
        )
    else:
        carts = source["shop_orders"].filter(
            "status is null and customerid is not null"
        )
        store = store.stage({name: _cluster_by_key(carts.select(_INDEX_KEY))})
    return with_provenance(store, name, version)


def build_cart_filter(
    store: Snapshot, customer_filter: KeyFilter, name: str = CART_INDEX_TABLE
) -> KeyFilter:
    """Convert a customer filter into an ``orderid`` filter for their open carts and cart lines."""
    return KeyFilter(materialize(customer_filter(store[name])), "orderid")


def stage_with_index(store: Snapshot, changes: Mapping[str, Change]) -> Snapshot:
    """Stage changes, along with the matching index updates if the store has an up-to-date index.

    The index tracks appended and upserted orders, whose customer must not change. A change that it
    cannot track leaves the index stale.
    """
    if CART_INDEX_TABLE not in store or not is_copy_of_version(
        store, CART_INDEX_TABLE, get_table_version(store, "shop_orders")
    ):
        return store.stage(changes)
    match changes.get("shop_orders"):
        case Append(rows) | Upsert(rows, _, None):
            store = store.stage(
                {**changes, CART_INDEX_TABLE: _build_index_change(store, rows)}
            )
        case Update(rows) if not {"status", "customerid"} & set(rows.columns):
            store = store.stage(changes)
        case _:
            return store.stage(changes)
    return with_provenance(
        store, CART_INDEX_TABLE, get_table_version(store, "shop_orders")
    )


def _build_index_change(store: Snapshot, orders: DataFrame) -> Change:
    """Upsert only the changed carts, or compact the index once its patches reach the base size."""
    index_rows = orders.dropna(subset="customerid").select(
        *_INDEX_KEY, F.isnotnull("status").alias(TOMBSTONE_COLUMN)
    )
    change = Upsert(index_rows, _INDEX_KEY, F.col(TOMBSTONE_COLUMN))
    index = store.tables[CART_INDEX_TABLE]
    patch_bytes = sum(get_size_bytes(store.spark, patch) for patch in index.patches)
    if patch_bytes < get_size_bytes(store.spark, index.folders[0]):
        return change
    return _cluster_by_key(change.applied_to(store[CART_INDEX_TABLE]))


def _cluster_by_key(carts: DataFrame) -> DataFrame:
    return carts.repartitionByRange(*_INDEX_KEY).sortWithinPartitions(_INDEX_KEY)
