"""Filter tables by key, using predicate pushdown to skip data that cannot match.

A join does not push its keys down to the file scan, so the keys are also summarized as a few range
predicates that let Parquet skip row groups and pages. This is effective when a table is roughly
sorted by key, as tables with increasing ids are.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetill.plans.joins import Keys, to_key_list, semi_join

# A single id, a sequence of ids, or a DataFrame with an id column.
Ids = int | Sequence[int] | DataFrame

_MAX_RANGES = 64
# A gap of fewer ids than this is too small to skip a whole Parquet page.
_MIN_RANGE_GAP = 1000


class KeyFilter:
    """Filters DataFrames to rows matching the given keys; null and duplicate keys have no effect."""

    def __init__(self, keys: Ids, on: Keys):
        self._on = to_key_list(on)
        self._table = keys if isinstance(keys, DataFrame) else None
        leading_key = F.col(self._on[0])
        if self._table is None:
            self._possible = leading_key.isin(
                [keys] if isinstance(keys, int) else list(keys)
            )
        elif dict(keys.dtypes)[self._on[0]] in ("int", "bigint"):
            predicates = (
                leading_key.between(*bounds)
                for bounds in _compute_key_ranges(keys, self._on[0])
            )
            self._possible = reduce(or_, predicates, F.lit(False))
        else:
            self._possible = F.lit(True)

    def __call__(self, df: DataFrame) -> DataFrame:
        filtered_df = df.filter(self._possible)
        return (
            filtered_df
            if self._table is None
            else semi_join(filtered_df, self._table, self._on)
        )


def filter_by_keys(df: DataFrame, keys: Ids, on: Keys) -> DataFrame:
    """Filter a single DataFrame by key; see ``KeyFilter``."""
    return KeyFilter(keys, on)(df)


def _compute_key_ranges(keys: DataFrame, column: str) -> list[list[int]]:
    """Return the min and max key of each equal-width bucket, merging nearby ranges."""
    min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
    if min_key is None:
        return []
    if max_key - min_key < _MIN_RANGE_GAP:
        return [[min_key, max_key]]
    bucket_width = (max_key - min_key) // _MAX_RANGES + 1
    buckets = keys.dropna(subset=column).groupBy(F.expr(f"{column} div {bucket_width}"))
    ranges = []
    for _, bucket_min, bucket_max in sorted(
        buckets.agg(F.min(column), F.max(column)).collect()
    ):
        if ranges and bucket_min - ranges[-1][1] < _MIN_RANGE_GAP:
            ranges[-1][1] = bucket_max
        else:
            ranges.append([bucket_min, bucket_max])
    return ranges
