"""Pseudorandom numbers derived only from a key and a seed, so retries are deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_random_int(key: Column, max_value: int, seed: int) -> Column:
    """Generate a uniformly distributed integer in ``[0, max_value]``, independently per key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % (max_value + 1)
