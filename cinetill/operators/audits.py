"""Data quality checks for constraints files cannot enforce: keys, foreign keys, column limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join, union_all
from cinetill.schemas import FOREIGN_KEYS, LINE_KEY, ForeignKey
from cinetill.sources.store import Tables

# Maximum length of a genre, language or country value in the dimension tables.
MAX_ATTRIBUTE_LENGTH = 32


def missing_ids(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """List the foreign key values missing from their parent table, with child row counts.

    Nulls are ignored. Ids are aggregated before the join to avoid shuffling a full child table.
    """
    return union_all(
        tables[fk.child]
        .filter(F.col(fk.column).isNotNull())
        .groupBy(fk.column)
        .agg(F.count("*").alias("row_count"))
        .join(tables[fk.parent], fk.column, "left_anti")
        .select(
            F.lit(fk.name).alias("child_column"),
            F.col(fk.column).alias("missing_id"),
            "row_count",
        )
        for fk in foreign_keys
    )


def mark_orphans(
    child: DataFrame, missing_keys: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add a ``reason`` to rows whose foreign keys reference one of the ``missing_ids``."""
    flagged = child.withColumn("reason", F.lit(None).cast("string"))
    for fk in foreign_keys:
        violations = missing_keys.filter(F.col("child_column") == fk.name).select(
            F.col("missing_id").alias(fk.column),
            F.lit(f"unknown_{fk.column}").alias("broken"),
        )
        flagged = lookup_join(flagged, violations, fk.column, "left").select(
            *child.columns, F.coalesce("reason", "broken").alias("reason")
        )
    return flagged


def orphan_rows(
    child: DataFrame, missing_keys: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Select rows that violate a given foreign key, with the first violation as ``reason``."""
    return mark_orphans(child, missing_keys, foreign_keys).filter("reason is not null")


def build_orphan_tables(
    tables: Tables, missing_keys: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> dict[str, DataFrame]:
    """Return each foreign key's ``orphan_rows`` as a table named ``orphans_<child>_<column>``."""
    return {
        f"orphans_{fk.child}_{fk.column}": orphan_rows(
            tables[fk.child], missing_keys, [fk]
        )
        for fk in foreign_keys
    }


def find_cardinality_violations(
    df: DataFrame, rule: str, key_columns: Sequence[str], allowed: int = 0
) -> DataFrame:
    """Report each non-null key with more than ``allowed`` rows as a violation of ``rule``."""
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > allowed)
        .select(
            F.lit(rule).alias("rule"),
            F.concat_ws("|", *key_columns).alias("key_text"),
            "n",
        )
    )


def constraint_violations(
    lines: DataFrame, credits: DataFrame, attributes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Report duplicate keys, null usernames and attribute values over the length limit."""
    actor_credits = credits.filter(F.col("kind") == "actor")
    null_usernames = customers.filter(F.col("username").isNull())
    overlong_attributes = attributes.filter(
        F.length("attr_value") > MAX_ATTRIBUTE_LENGTH
    )
    return union_all(
        [
            find_cardinality_violations(lines, "line_key", LINE_KEY, allowed=1),
            find_cardinality_violations(
                actor_credits, "actor_key", ["personid", "movieid"], allowed=1
            ),
            find_cardinality_violations(
                customers, "username_key", ["username"], allowed=1
            ),
            find_cardinality_violations(
                null_usernames, "username_null", ["customerid"]
            ),
            find_cardinality_violations(
                overlong_attributes, "value_length", ["kind", "attr_value"]
            ),
        ]
    )
