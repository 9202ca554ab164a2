"""Reports that run each operator on the tables in a data directory with production parameters.

Large outputs, such as texts and token ids, are replaced by their digests. Reports that can be
expressed in plain SQL have a DuckDB equivalent in ``sql/<report>.sql``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.llm import labels, packing
from cinetill.llm.corpus import read_table
from cinetill.llm.exact_dedup import find_copies
from cinetill.llm.filter_audit import audit_standard_filters
from cinetill.llm.near_dedup import find_near_duplicates
from cinetill.llm.piece_codec import PieceCodec
from cinetill.llm.quality_classifier import QualityModel, fit_quality
from cinetill.llm.quality_rules import apply_quality_rules, build_language_profiles
from cinetill.llm.source_divergence import audit_sources
from cinetill.llm.substring_dedup import remove_repeated_windows
from cinetill.llm.suffix_dedup import MIN_REPEAT_BYTES, compare_min_lengths
from cinetill.llm.token_files import read_token_files, write_token_files
from cinetill.llm.tokenizing import find_tokenizer_file
from cinetill.llm.toxicity import fit_toxicity
from cinetill.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    build_rule_table,
)
from cinetill.plans.lineage import new_shared_path

TOXICITY_HOLD_OUT = labels.HoldOut(modulus=5, remainder=0)
QUALITY_HOLD_OUT = labels.HoldOut(modulus=3, remainder=1)

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels outside the holdout set."""
    documents = read_table(spark, data_dir)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels"), TOXICITY_HOLD_OUT
    )
    return labels.report(model.score(documents), TOXICITY_HOLD_OUT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, training on the labels outside the holdout set."""
    scored = fit_default_quality_model(spark, data_dir).score(
        read_table(spark, data_dir)
    )
    return labels.report(scored, QUALITY_HOLD_OUT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the basic quality rules and its language profile."""
    documents = read_table(spark, data_dir)
    return apply_quality_rules(documents, build_language_profiles(documents))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained among its exact duplicates."""
    return find_copies(read_table(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word window that occurs more than once in the corpus."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir), window=35)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus.

    This threshold misses duplicate passages of 50 to 60 words, so the ``passage_`` columns report
    the same metrics at ``MIN_REPEAT_BYTES``, the threshold used by the corpus pipeline.
    """

    def metric_columns(struct_name: str, prefix: str = "") -> list[Column]:
        return [
            F.col(f"{struct_name}.n_removed").alias(f"{prefix}n_removed"),
            F.size(f"{struct_name}.spans").cast("long").alias(f"{prefix}n_spans"),
            F.sha2(f"{struct_name}.kept_bytes", 256).alias(f"{prefix}kept_sha256"),
        ]

    min_lengths = {"strings": 400, "passages": MIN_REPEAT_BYTES}
    return compare_min_lengths(read_table(spark, data_dir), min_lengths).select(
        "doc_id",
        "strings.n_bytes",
        *metric_columns("strings"),
        *metric_columns("passages", "passage_"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the placement of each piece."""
    return packing_report(read_table(spark, data_dir), tokenizer_dir)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to ``out_dir`` and report the files' contents.

    ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_path = out_dir or new_shared_path(spark, "tokens")
    tokenizer_path = find_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir), output_path, tokenizer_path, end_id=1
    )
    return _with_checksum(read_token_files(spark, output_path))


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, decode them again, and verify both steps."""
    codec = PieceCodec(spark, find_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return codec.verified(read_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``, also blocking aliases of blocked URLs."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank same-language sources by divergence and list its distinctive terms."""
    return audit_sources(read_table(spark, data_dir), min_documents=10, top_terms=10)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per source for all 120 orderings of the five standard filters."""
    labels_df = read_table(spark, data_dir, "labels")
    return audit_standard_filters(read_table(spark, data_dir), labels_df)


def fit_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``."""
    labels_df = read_table(spark, data_dir, "labels")
    return fit_quality(read_table(spark, data_dir), labels_df, QUALITY_HOLD_OUT)


def packing_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer, keeping a checksum of each piece's ids."""
    tokenizer_path = find_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack_best_fit(
        _with_checksum(packing.tokenize_and_split(documents, tokenizer_path, end_id=0))
    )


def expected_sql(report_name: str) -> str:
    """Return the reference SQL query that produces the same rows as the named report."""
    return (files(__package__) / "sql" / f"{report_name}.sql").read_text(
        encoding="utf-8"
    )


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
