"""Table I/O helpers, and row keys that identify documents with null or duplicate ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize

# Word separators, written for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Write a DataFrame to shared storage, then clean up its shuffle files.

    Spark would otherwise keep them until garbage collection, and they can be as large as the corpus.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def collapse_whitespace(text_col: Column) -> Column:
    """Replace each run of whitespace with one space; the pattern skips single spaces."""
    return F.regexp_replace(
        text_col, rf"[\x09-\x0D][{WHITESPACE_CHARS}]*| [{WHITESPACE_CHARS}]+", " "
    )


def row_key() -> Column:
    """Return a non-null ``key`` struct that sorts rows by ``doc_id``, with null ids last.

    A text hash separates rows with the same id, so only interchangeable rows share a key.
    """
    is_null_id = F.col("doc_id").isNull()
    text_hash = F.xxhash64(text())
    return F.struct(
        is_null_id.alias("unnamed"), doc_id(), text_hash.alias("variant")
    ).alias("key")


def keep_canonical_rows(documents: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per canonical key.

    ``assignments`` maps each row's ``key`` to its canonical key, ``winner``. Only non-canonical or
    duplicated keys are joined, so no text is shuffled as long as there are few of them.
    """
    key_stats = assignments.groupBy("key").agg(
        F.bool_or(F.col("key") == F.col("winner")), F.count("*")
    )
    duplicate_keys = store(
        key_stats.toDF("key", "wins", "copies").filter("not wins or copies > 1")
    )
    keyed_docs = documents.select(row_key(), F.struct("*").alias("row"))
    deduplicated = lookup_join(keyed_docs, duplicate_keys, "key", "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("wins")
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(
                keyed_docs, repeated_canonical_keys, "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
