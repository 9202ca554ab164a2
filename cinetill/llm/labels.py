"""Train/test splitting, training data sampling and score reporting for document classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetill.llm import corpus
from cinetill.plans.joins import semi_join


@dataclass(frozen=True)
class HoldOut:
    """A deterministic test split of the ids where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def column(self) -> Column:
        """Return the boolean ``held_out`` column, which is false for null ids."""
        checksum = F.crc32(corpus.doc_id().cast("string").cast("binary"))
        return (checksum % self.modulus).eqNullSafe(self.remainder).alias("held_out")


def training_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    hold_out: HoldOut,
    max_rows: int,
) -> DataFrame:
    """Return ``text`` and a 0/1 ``label`` for at most ``max_rows`` documents that are not held out.

    Documents are sampled by a hash of their id. Labels that are null, are not 0 or 1, or have no
    matching document are skipped. Conflicting labels for an id resolve to 1; if an id has several
    texts, the first in sort order is used.
    """
    train_labels = labels.filter(
        F.col(label_col).cast("int").isin(0, 1) & ~hold_out.column()
    )
    labels_by_id = train_labels.groupBy(corpus.doc_id()).agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    texts = documents.select(corpus.doc_id(), corpus.text().alias("text"))
    sampled_labels = (
        semi_join(labels_by_id, texts, "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def report(scores: DataFrame, hold_out: HoldOut) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted``, predicting 1 for scores of at least 0.5."""
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", hold_out.column(), "score", predicted)
