"""Five-stage ``cinetill.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, whatever the schema. Null texts are treated as empty,
null and duplicate ids are allowed, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.llm.corpus import read_table
from cinetill.llm.exact_dedup import drop_copies
from cinetill.llm.near_dedup import drop_near_duplicates
from cinetill.llm.queries import packing_report, fit_default_quality_model
from cinetill.llm.suffix_dedup import MIN_REPEAT_BYTES, trim_repeated_bytes
from cinetill.plans.lineage import delete_materialized, temporary_results


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier to the labels in ``sf_dir`` and drop rows that score below 0.5."""
    return fit_default_quality_model(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by whitespace-normalized text, keeping exactly one row with the lowest id."""
    return drop_copies(docs)


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per cluster of near-duplicate or identical rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of passages of at least ``MIN_REPEAT_BYTES`` repeated in the corpus.

    All rows are retained, even if their text becomes empty. An int or bigint ``n_chars`` column is
    recomputed and keeps its type; one of any other type is passed through unchanged.
    """
    trimmed = trim_repeated_bytes(docs, MIN_REPEAT_BYTES)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return trimmed
    return trimmed.withColumn("n_chars", F.length("text").cast(n_chars_type))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents into 2,048-token sequences. Return one row per piece."""
    return packing_report(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_similar_documents),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` for the next stage to
    read. The stage's intermediate tables and materialized input are then deleted.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_results(spark) as checkpoint:
            result = checkpoint(stage(spark, docs, sf_dir))
        delete_materialized(docs)
        docs = result
    return docs
