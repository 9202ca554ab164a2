"""Partition sizing that keeps task size stable as tables grow.

Spark sizes tasks by compressed bytes. A row of a few ids takes 10 to 20 times as much memory in a
sort or hash table, so a typical 64 MB task expands to about 1 GB. Tasks grow larger still once the
data outgrows the session's shuffle partition count.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
# Approximate compressed size of ROWS_PER_TASK narrow rows.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.files.maxPartitionBytes": "8m",
}


@contextmanager
def tasks_sized_for(largest: DataFrame) -> Iterator[None]:
    """Temporarily use small partitions, scaling their number to the ``largest`` stored table.

    Unlike ``repartition(n)``, this still lets Spark split skewed partitions and coalesce small
    ones. Settings that already have a value are preserved, and the partition count is never
    lowered. The settings apply to the whole session until the context exits.
    """
    conf = largest.sparkSession.conf
    settings = dict(_PARTITION_SIZE_SETTINGS)
    num_partitions = largest.count() // ROWS_PER_TASK
    if num_partitions > int(conf.get("spark.sql.shuffle.partitions")):
        settings[_INITIAL_PARTITIONS_SETTING] = str(num_partitions)
    unset_keys = [key for key in settings if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            conf.unset(key)
