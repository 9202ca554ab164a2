"""Top-k rows per group, limited before the shuffle so that no task processes a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.plans.joins import Keys, to_key_list

_NUM_SALTS = 256


def top_k(
    df: DataFrame,
    group_by: Keys,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. ``order_by`` must have no ties."""
    keys = to_key_list(group_by)
    # Up to this threshold Spark limits each group within each input partition; above it, we salt.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.hash(*df.columns), F.lit(_NUM_SALTS))
        df = _limit_per_group(df, [*keys, salt], order_by, k, rank_col).drop(rank_col)
    return _limit_per_group(df, keys, order_by, k, rank_col)


def filter_max_per_group(df: DataFrame, group_by: Keys, value_col: str) -> DataFrame:
    """Return the rows with the maximum ``value_col`` in each group, including ties."""
    window = Window.partitionBy(to_key_list(group_by)).orderBy(F.desc(value_col))
    return (
        df.withColumn("_rank", F.rank().over(window)).filter("_rank = 1").drop("_rank")
    )


def _limit_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
