"""Jobs that migrate the raw tables to a cleaned, normalized store."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.functions.money import MONEY_SUM_TYPE
from cinetill.jobs import ACCOUNTING_DATE
from cinetill.operators import audits, dimensions, pricing
from cinetill.operators.accounts import (
    PERSONAL_COLUMNS,
    reshape_customers,
    assign_random_balances,
)
from cinetill.operators.actors import deduplicate_credits
from cinetill.operators.catalogue import split_year_range
from cinetill.plans.joins import union_all
from cinetill.plans.lineage import materialize, temporary_results
from cinetill.schemas import (
    ATTRIBUTE_TABLES,
    FOREIGN_KEYS,
    LINE_KEY,
    STATE_TABLE_SCHEMAS,
)
from cinetill.sources import copies
from cinetill.sources.files import list_file_metadata
from cinetill.sources.origins import PROVENANCE_KEY
from cinetill.sources.store import Snapshot, load_tables
from cinetill.streaming.accounts import LEDGER

CLEAN_TABLES = (
    *(name for name in STATE_TABLE_SCHEMAS if name != "movie_attributes"),
    *(name for pair in ATTRIBUTE_TABLES.values() for name in pair),
)

# Column to sum as each table's control total in the migration report.
CONTROL_TOTAL_COLUMNS = {"orderdetail": "price", "shop_orders": "netamount"}


def normalize_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write genre, language and country dimension and bridge tables, and return them joined."""
    snapshot = load_tables(spark, data_dir)
    with temporary_results(spark):
        tables = dimensions.normalize_attributes(snapshot["movie_attributes"])
        published = snapshot.branch(out_dir, "normalize_attributes").publish(tables)
    return dimensions.resolve_bridges(published)


def migrate_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of_year: int = ACCOUNTING_DATE.year,
    seed: int = 0,
    drop_columns: Sequence[str] = PERSONAL_COLUMNS,
) -> DataFrame:
    """Clean the raw tables in stages and return the resulting row counts and control totals.

    Completed stages are checkpointed in a subdirectory of ``out_dir``, so an interrupted run can
    resume with the same input files and parameters. Nothing is published to ``out_dir`` itself
    until all stages complete. Rows whose parent is missing or quarantined are written to
    ``quarantined_<table>`` with a reason.
    Omit ``city`` and ``creditcardtype`` from ``drop_columns`` if downstream jobs filter on them.
    """
    stages = {
        "reshape": partial(_reshape_tables, seed=seed, drop_columns=drop_columns),
        "enforce_keys": partial(
            _enforce_keys,
            children=["shop_orders", "inventory", "credits", "movie_attributes"],
        ),
        "enforce_line_keys": partial(_enforce_keys, children=["orderdetail"]),
        "normalize_and_reprice": partial(_normalize_and_reprice, as_of_year=as_of_year),
        "fill_amounts": _fill_amounts,
    }
    target = load_tables(spark, data_dir).branch(out_dir, "migrate_store")
    ledgers = [name for name in target.held if name == LEDGER or name.endswith("_seen")]
    if ledgers or target.progress.keys() - {PROVENANCE_KEY}:
        raise ValueError(
            f"Events were already applied to {target.root}; use a new out_dir."
        )
    fingerprint = _fingerprint(target, as_of_year, seed, *drop_columns)
    staging = target.resume(f"{target.root}/migration-{fingerprint}")
    for name, stage in stages.items():
        if name not in staging.progress:
            with temporary_results(spark):
                staging = staging.publish(stage(staging), **{name: "done"})
    tables = {**target.tables, **target.held, **staging.tables}
    target = copies.sync(replace(target, tables=tables, held={})).publish({})
    return union_all(_summarize_table(name, target[name]) for name in CLEAN_TABLES)


def _fingerprint(source: Snapshot, *parameters: int | str) -> str:
    """Hash input file metadata and parameters so stages of other migrations are never reused."""
    tables = [source.tables[name] for name in STATE_TABLE_SCHEMAS]
    file_metadata = [
        list_file_metadata(source.spark, path)
        for t in tables
        for path in (*t.folders, *t.patches)
    ]
    return sha256(repr((file_metadata, parameters)).encode()).hexdigest()[:16]


def _reshape_tables(
    shop: Snapshot, seed: int, drop_columns: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        "customers": assign_random_balances(
            reshape_customers(shop["customers"], drop_columns), seed=seed
        ),
        "movies": split_year_range(shop["movies"]),
        "people": shop["people"],
        "products": shop["products"],
        "orderdetail": pricing.merge_duplicate_lines(shop["orderdetail"]).drop(
            "merged_rows"
        ),
        "credits": deduplicate_credits(shop["credits"]),
    }


def _enforce_keys(shop: Snapshot, children: Sequence[str]) -> dict[str, DataFrame]:
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.enforced and fk.child in children]
    missing_ids = materialize(audits.missing_ids(shop, foreign_keys))
    tables = {}
    for name in children:
        flagged_rows = audits.mark_orphans(
            shop[name], missing_ids, [fk for fk in foreign_keys if fk.child == name]
        )
        tables[name] = flagged_rows.filter("reason is null").drop("reason")
        tables[f"quarantined_{name}"] = flagged_rows.filter("reason is not null")
    return tables


def _normalize_and_reprice(shop: Snapshot, as_of_year: int) -> dict[str, DataFrame]:
    lines = pricing.reprice_lines(
        *shop.read("orderdetail", "shop_orders", "products"), as_of_year
    )
    attribute_tables = dimensions.normalize_attributes(shop["movie_attributes"])
    return attribute_tables | {
        "orderdetail": lines.select(*LINE_KEY, "price", "quantity")
    }


def _fill_amounts(shop: Snapshot) -> dict[str, DataFrame]:
    orders, lines = shop.read("shop_orders", "orderdetail")
    return {
        "shop_orders": pricing.fill_order_amounts(orders, lines).select(orders.columns)
    }


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    control_total = (
        F.sum(CONTROL_TOTAL_COLUMNS[name])
        if name in CONTROL_TOTAL_COLUMNS
        else F.lit(None)
    )
    return df.select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        control_total.cast(MONEY_SUM_TYPE).alias("amount"),
    )
