"""Cascading deletes across foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.operators.inventory import get_unalerted_products
from cinetill.operators.references import (
    get_declared_foreign_keys,
    infer_foreign_keys,
    sort_tables_topologically,
)
from cinetill.plans.joins import semi_join, union_all, anti_join
from cinetill.plans.lineage import materialize
from cinetill.schemas import PRIMARY_KEYS, REPLAY_LOG
from cinetill.sources.store import Tables


@dataclass(frozen=True)
class Deletion:
    """The ``kept`` rows and the keys of the ``removed`` rows for each table in a cascade."""

    kept: dict[str, DataFrame]
    removed: dict[str, DataFrame]


def cascade_delete(
    tables: Tables, targets: Mapping[str, Column | DataFrame]
) -> Deletion:
    """Delete the targeted rows and cascade through the enforced foreign keys of ``tables``.

    A target is a row predicate or a DataFrame of primary keys. Pre-existing orphan rows are
    retained, as are products with a stock-out alert and all their dependent rows.
    """
    foreign_keys = [
        fk
        for fk in (*get_declared_foreign_keys(tables), *infer_foreign_keys(tables))
        if fk.enforced
    ]
    kept, removed = {}, {}
    for name in sort_tables_topologically(foreign_keys, targets):
        criteria = [
            (removed[fk.parent], fk.column)
            for fk in foreign_keys
            if fk.child == name and fk.parent in removed
        ]
        if name in targets:
            criteria.append(
                (
                    _exclude_blocked_targets(tables, name, targets[name]),
                    PRIMARY_KEYS.get(name),
                )
            )
        if not criteria:
            continue
        remaining, deleted_dfs = tables[name], []
        for criterion, join_key in criteria:
            remaining, deleted = _split_deleted_rows(remaining, criterion, join_key)
            deleted_dfs.append(deleted)
            if name == REPLAY_LOG:
                remaining = remaining.unionByName(
                    deleted.drop(join_key), allowMissingColumns=True
                )
        key_columns = dict.fromkeys(
            fk.column for fk in foreign_keys if name in (fk.child, fk.parent)
        )
        kept[name], removed[name] = remaining, union_all(deleted_dfs).select(
            *key_columns
        )
        # Materialize so Spark knows the key set is small and avoids shuffling large child tables.
        if any(fk.parent == name for fk in foreign_keys):
            removed[name] = materialize(removed[name])
    return Deletion(kept, removed)


def count_deletions_per_customer(deletion: Deletion) -> DataFrame:
    """Count the deleted orders and order lines for each deleted customer."""
    per_order = deletion.removed["orderdetail"].groupBy("orderid").count()
    per_customer = (
        deletion.removed["shop_orders"]
        .join(per_order, "orderid", "left")
        .groupBy("customerid")
        .agg(
            F.count("*").alias("orders_deleted"), F.sum("count").alias("lines_deleted")
        )
    )
    customers = deletion.removed["customers"].select("customerid")
    return customers.join(per_customer, "customerid", "left").fillna(0)


def count_deletions_per_product(
    target_products: DataFrame, inventory: DataFrame, lines: DataFrame
) -> DataFrame:
    """Count dependent rows deleted per targeted product, flagging those ``blocked`` by an alert."""
    inventory_rows = inventory.select(
        "prod_id", "empty_date", F.lit(1).alias("records")
    )
    is_blocked = F.col("empty_date").isNotNull()

    def zero_if_blocked(count_column: str) -> Column:
        return F.coalesce(F.when(~is_blocked, F.col(count_column)), F.lit(0)).cast(
            "bigint"
        )

    return (
        target_products.join(inventory_rows, "prod_id", "left")
        .join(lines.groupBy("prod_id").count(), "prod_id", "left")
        .select(
            "prod_id",
            is_blocked.alias("blocked"),
            zero_if_blocked("records").alias("inventory_deleted"),
            zero_if_blocked("count").alias("lines_deleted"),
        )
    )


def compare_row_counts(before: Tables, after: Tables, names: list[str]) -> DataFrame:
    """Count the rows of each named table before and after a deletion."""

    def count_rows(name: str) -> DataFrame:
        before_df = before[name].select(F.lit(True).alias("old"))
        after_df = after[name].select(F.lit(False).alias("old"))
        rows_before = F.count_if("old")
        rows_after = F.count_if(~F.col("old"))
        return before_df.union(after_df).select(
            F.lit(name).alias("table_name"),
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("deleted"),
            rows_after.alias("rows_after"),
        )

    return union_all(map(count_rows, names))


def _exclude_blocked_targets(
    tables: Tables, name: str, target: Column | DataFrame
) -> Column | DataFrame:
    if name != "products":
        return target
    _, target_products = _split_deleted_rows(tables[name], target, PRIMARY_KEYS[name])
    return get_unalerted_products(target_products, tables["inventory"])


def _split_deleted_rows(
    df: DataFrame, criterion: Column | DataFrame, join_key: str | None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(remaining, deleted)`` using a predicate or a DataFrame of keys."""
    if isinstance(criterion, DataFrame):
        return anti_join(df, criterion, join_key), semi_join(df, criterion, join_key)
    return df.filter(~criterion.eqNullSafe(True)), df.filter(criterion)
