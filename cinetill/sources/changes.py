"""Change operations on stored tables. ``applied_to`` returns the table's next version."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import Keys, to_key_list, lookup_join, anti_join
from cinetill.plans.narrowing import filter_by_keys

TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Replace:
    """Overwrite the entire table with ``rows``."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class ReplacePartitions:
    """Overwrite the partitions for the given ``values`` of the table's first partition column."""

    rows: DataFrame
    values: Sequence[str]


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        return target_df.unionByName(self.rows, allowMissingColumns=True)


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing all existing rows with the same key.

    Rows matching ``remove_when`` delete the existing rows and are not inserted.
    """

    rows: DataFrame
    key: Keys
    remove_when: Column | None = None

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        upserts = (
            self.as_patch(target_df)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )
        return anti_join(target_df, self.rows, self.key).unionByName(
            upserts, allowMissingColumns=True
        )

    def as_patch(self, target_df: DataFrame) -> DataFrame:
        is_deleted = (
            F.lit(False)
            if self.remove_when is None
            else self.remove_when.eqNullSafe(True)
        )
        return (
            Append(self.rows)
            .applied_to(target_df.limit(0))
            .withColumn(TOMBSTONE_COLUMN, is_deleted)
        )


@dataclass(frozen=True)
class Update:
    """Overwrite or add columns on matching rows without inserting. Expects one row per key."""

    rows: DataFrame
    key: Keys

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        return self._overwritten(target_df, "left")

    def as_patch(self, target_df: DataFrame) -> DataFrame:
        matched_df = filter_by_keys(target_df, self.rows, self.key)
        return self._overwritten(matched_df, "inner").withColumn(
            TOMBSTONE_COLUMN, F.lit(False)
        )

    def _overwritten(self, target_df: DataFrame, how: str) -> DataFrame:
        keys = to_key_list(self.key)
        update_columns = [name for name in self.rows.columns if name not in keys]
        new_values = F.col("_new")
        exprs = {name: F.col(name) for name in target_df.columns}
        for name in update_columns:
            exprs[name] = F.when(new_values.isNotNull(), new_values[name]).otherwise(
                exprs.get(name)
            )
        joined_df = lookup_join(
            target_df,
            self.rows.select(*keys, F.struct(update_columns).alias("_new")),
            keys,
            how,
        )
        return joined_df.select([expr.alias(name) for name, expr in exprs.items()])


Change = DataFrame | Replace | ReplacePartitions | Append | Upsert | Update
