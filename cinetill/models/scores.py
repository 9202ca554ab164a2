"""Fixed-point scores whose sums are order-independent, so that predictions are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_log(value: Column) -> Column:
    """Return the natural log times 1e6 as a bigint; float sums would vary with the partitioning."""
    return (F.log(value) * 1_000_000).cast("bigint")
