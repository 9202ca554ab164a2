"""Row numbers and running totals over groups of any size.

A standard window sends a whole group to one task. Here the rows are first range-partitioned into
sorted blocks of about one partition each. Windows run within blocks, and aggregates over a group's
earlier blocks are joined in from a summary with at most one row per block.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.plans.lineage import materialize, repartition_like
from cinetill.plans.sizing import ROWS_PER_TASK

BLOCK_COLUMN = "_block"
# Block id for groups that are not split.
_UNSPLIT_BLOCK = -1

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class BlockWindow:
    """A window over all preceding rows, partitioned by ``within`` and sorted by ``order``.

    ``within`` must name at least one column without nulls, and ``order`` must have no ties.

    ``crowded`` optionally lists the hot keys: values of the first ``within`` column whose groups
    may be too large for one task (see ``find_hot_keys``). Only those groups are then split into
    blocks, and all others use a standard window.
    """

    within: Sequence[str]
    order: Sequence[Column | str]
    crowded: Sequence[int] | None = None

    def cut(self, rows: DataFrame) -> DataFrame:
        """Assign rows to blocks. Split groups are materialized because block bounds are sampled."""
        if self.crowded is None:
            return self._stored_blocks(rows)
        unsplit_df = rows.withColumn(BLOCK_COLUMN, F.lit(_UNSPLIT_BLOCK))
        if not self.crowded:
            return unsplit_df
        is_hot_key = F.col(self.within[0]).isin(*self.crowded)
        return unsplit_df.filter(~is_hot_key).unionByName(
            self._stored_blocks(rows.filter(is_hot_key))
        )

    def _stored_blocks(self, rows: DataFrame) -> DataFrame:
        partitioned_df = rows.repartitionByRange(*self.within, *self.order)
        blocks = materialize(
            partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
        )
        return blocks.withMetadata(BLOCK_COLUMN, {"files": len(blocks.inputFiles())})

    def preceding(
        self,
        blocks: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add sums (0 if empty) and maxima over the preceding rows of each row's group.

        ``blocks`` is the output of ``cut``, possibly with columns added or rows filtered out.
        """
        measures = [(name, F.sum, value) for name, value in (sums or {}).items()]
        measures += [(name, F.max, value) for name, value in (maxima or {}).items()]
        block_key = [*self.within, BLOCK_COLUMN]
        is_unsplit = self.crowded is not None and not self.crowded
        block_window = _earlier(self.within, [BLOCK_COLUMN])
        row_window = _earlier(self.within if is_unsplit else block_key, self.order)

        def combine_aggs(agg_fn, value, carry):
            within_block = agg_fn(value).over(row_window)
            if agg_fn is F.max:
                return F.greatest(within_block, carry)
            return F.coalesce(within_block, F.lit(0)) + F.coalesce(carry, F.lit(0))

        # With a single block there are no earlier aggregates to carry over.
        if is_unsplit or blocks.schema[BLOCK_COLUMN].metadata.get("files") == 1:
            return blocks.withColumns(
                {name: combine_aggs(*spec, F.lit(None)) for name, *spec in measures}
            )
        split_df = (
            blocks.filter(F.col(BLOCK_COLUMN) != _UNSPLIT_BLOCK)
            if self.crowded
            else blocks
        )
        carry_df = (
            split_df.groupBy(block_key)
            .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in measures))
            .select(
                *block_key,
                F.count("*").over(block_window).alias("_earlier"),
                F.struct(
                    *(
                        agg_fn(name).over(block_window).alias(name)
                        for name, agg_fn, _ in measures
                    )
                ).alias("_carried"),
            )
            .filter("_earlier > 0")
            .drop("_earlier")
        )

        # Safe to broadcast: only a block's first group can start in an earlier block, so there is
        # at most one row per partition.
        return (
            blocks.join(F.broadcast(carry_df), block_key, "left")
            .withColumns(
                {
                    name: combine_aggs(*spec, F.col("_carried")[name])
                    for name, *spec in measures
                }
            )
            .drop("_carried")
        )

    def running_total(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running total of a non-null value within each group, including the current row."""
        totals = self.preceding(self.cut(rows), sums={name: value})
        return totals.withColumn(name, F.col(name) + value).drop(BLOCK_COLUMN)


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Collect the key values with more than ``ROWS_PER_TASK`` rows; there can only be a few."""
    key_counts = rows.groupBy(key).count()
    return [
        row[key] for row in key_counts.filter(F.col("count") > ROWS_PER_TASK).collect()
    ]


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a global 1-based row number with a single range shuffle. ``order`` must have no ties.

    ``like`` is an optional materialized table of about the same size; see ``repartition_like``.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    blocks = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({BLOCK_COLUMN: F.spark_partition_id(), name: position})
    )
    blocks = materialize(blocks if like is None else repartition_like(blocks, like))
    block_sizes = dict(blocks.groupBy(BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=1,
    )
    block_offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col(BLOCK_COLUMN)
    ]
    return blocks.withColumn(name, block_offset + F.col(name)).drop(BLOCK_COLUMN)


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def assign_ids(
    new_df: DataFrame,
    existing_df: DataFrame,
    column: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Assign consecutive ids to new rows in ``order``, starting after the maximum existing id."""
    numbered_df = number_rows(new_df, order, column)
    return numbered_df.withColumn(
        column, F.col(column) + get_max_id(existing_df, column)
    )


def _earlier(partition_cols: Sequence[str], order: Sequence[Column | str]):
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)
