"""Exact deduplication with a three-stage salted aggregation, so no text becomes a hot key.

Rows are aggregated within each input partition, then within salted digest groups, and finally
across salts. The text is part of the grouping key in every stage: the digest only co-locates rows,
so a hash collision never makes different texts duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetill.llm import corpus

_SALTED_GROUP = ["salt", "salt_winner"]


def find_copies(
    documents: DataFrame,
    salts: int | None = None,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group documents whose texts are equal after collapsing each whitespace run to one space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every input row. ``keep_id`` is
    the group's smallest id, or null if it has none. ``kept`` flags every row with that id, so
    duplicate rows can both be flagged. Null and empty texts form one group; whitespace-only text
    is not empty. ``salts`` defaults to the number of shuffle partitions, so a text that makes up a
    third of the table produces salted groups a third the size of a partition.
    """
    return _group_duplicates(documents, salts, digest).select(
        "key.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        F.col("key.doc_id").eqNullSafe(F.col("winner.doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(documents: DataFrame, salts: int | None = None) -> DataFrame:
    """Deduplicate to exactly one row per ``find_copies`` group, with all columns unchanged."""
    return corpus.keep_canonical_rows(
        documents, _group_duplicates(documents, salts, F.xxhash64)
    )


def _group_duplicates(
    documents: DataFrame, salts: int | None, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return each row's ``key`` with its group's canonical key (``winner``), size and digest."""
    salts = salts or int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    content = corpus.collapse_whitespace(corpus.text())
    # Use one salt per partition so that partial aggregation emits each of its texts only once.
    salted_docs = documents.select(
        corpus.row_key(),
        content.alias("content"),
        (F.spark_partition_id() % salts).alias("salt"),
    )
    salted_groups = salted_docs.groupBy(
        digest(F.col("content")).alias("digest"), "salt", "content"
    ).agg(F.collect_list("key").alias("members"))
    # Shuffle each group's text separately from its members, or hot keys would reintroduce the skew.
    is_text_row = F.col("travels")
    split_groups = salted_groups.withColumn(
        "travels", F.explode(F.lit([True, False]))
    ).select(
        *("digest", "salt", "travels"),
        F.array_min("members").alias("salt_winner"),
        F.size("members").alias("size"),
        F.when(is_text_row, F.col("content")).alias("content"),
        F.when(~is_text_row, F.col("members")).alias("members"),
    )
    text_window = Window.partitionBy(
        "digest", "content", F.when(~is_text_row, F.col("salt"))
    )
    combined = corpus.store(
        split_groups.select(
            *(*_SALTED_GROUP, "travels", "members"),
            F.min("salt_winner").over(text_window).alias("winner"),
            F.sum("size").over(text_window).alias("group_size"),
            F.sha2("content", 256).alias("text_sha256"),
        )
    )
    members = combined.filter(~is_text_row).select(*_SALTED_GROUP, "members")
    assignments = combined.filter(is_text_row).drop("members")
    return members.join(assignments, _SALTED_GROUP).withColumn(
        "key", F.explode("members")
    )
