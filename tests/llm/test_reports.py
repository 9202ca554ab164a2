"""Test reports against SQL or pure-Python references, and verify each pipeline stage."""

import os
import subprocess
import sys
from itertools import accumulate
from pathlib import Path
from random import Random
from struct import pack
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cinetill.llm import queries
from cinetill.llm.tokenizing import find_tokenizer_file
from tests.llm.corpora import (
    SCHEMA,
    replace_random_words,
    hex_digest,
    make_edge_case_documents,
    generate_prose,
)
from tests.llm.test_classifiers import LABELS, make_labelled_corpus
from tests.llm.test_packing import group_and_validate_sequences
from tests.llm.test_quality_rules import BASE_COLUMNS, base_counts
from tests.llm.test_repeats import expected_byte_repeats
from tests.llm.test_tokenizing import reference_token_ids
from tests.support import make_arrow_table, to_multiset, to_spark_schema

REPORTS_WITH_SQL = """
    exact_copies near_copies repeated_word_windows source_divergences filter_interactions
""".split()
REPORTS_WITHOUT_SQL = """
    toxicity_scores quality_scores quality_verdicts repeated_byte_strings packed_pieces
    stored_token_ids sentence_pieces url_verdicts
""".split()

# The library is importable only on the driver, not on its Python workers.
_RUN_REPORTS_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

_, library, folder, *names = sys.argv
sys.path.insert(0, library)
import corpus_pipeline
from cinetill import build_session
from cinetill.llm import queries

settings = {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": f"{folder}/scratch"}
spark = build_session("local[4]", settings | {"spark.driver.memory": "3g"})
reports = {"pipeline": corpus_pipeline.run} | {name: getattr(queries, name) for name in names}
with ThreadPoolExecutor(4) as pool:
    list(pool.map(lambda n: reports[n](spark, folder).write.parquet(f"{folder}/{n}"), reports))
"""


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, sample_shop, name):
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.read_parquet(f"{sample_shop}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.expected_sql(name))
    report_df = getattr(queries, name)(spark, sample_shop)
    assert report_df.schema.simpleString() == to_spark_schema(expected).simpleString()
    assert to_multiset(report_df) == to_multiset(expected.fetchall())


def write_data_folder(data_dir: Path, extra_rows: list[tuple]) -> list[tuple]:
    """Write Parquet inputs for the labelled corpus plus `extra_rows`; return all document rows."""
    rows, labels_by_id = make_labelled_corpus()
    document_rows = [
        (*row, "en", f"source {n % 2}") for n, row in enumerate(extra_rows + rows)
    ]
    tables = {
        "documents": (f"{SCHEMA}, source string", document_rows),
        "labels": (
            LABELS,
            [(doc_id, *labels.values()) for doc_id, labels in labels_by_id.items()],
        ),
        "pages": (
            "page_id bigint, url string, html string",
            [(1, "http://example.net/es/")],
        ),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), data_dir / f"{name}.parquet")
    return extra_rows + rows


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(extra_rows: list[tuple]) -> str:
        write_data_folder(tmp_path, extra_rows)
        return str(tmp_path)

    return write


@pytest.fixture(scope="module")
def reported(spark, tmp_path_factory):
    """Run all reports on workers without the library; return the input rows and a report reader."""
    rng = Random(6)
    data_dir = tmp_path_factory.mktemp("reports")
    long_passage = generate_prose(rng, 110)
    short_passage = generate_prose(rng, 55)
    texts = [
        None,
        "",
        generate_prose(rng, 2500),
        f"{long_passage} {generate_prose(rng, 9)} {short_passage}",
        f"a {long_passage}",
        short_passage,
    ]
    rows = write_data_folder(data_dir, list(enumerate(texts)))
    library_dir = Path(corpus_pipeline.__file__).parent
    subprocess.run(
        [
            sys.executable,
            "-c",
            _RUN_REPORTS_SCRIPT,
            library_dir,
            data_dir,
            *REPORTS_WITHOUT_SQL,
            *REPORTS_WITH_SQL,
        ],
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        cwd=data_dir,
        check=True,
    )
    return rows, lambda name: [
        Row(**row) for row in pq.read_table(data_dir / name).to_pylist()
    ]


def checksum(ids: list[int]) -> int:
    return crc32(pack(f"<{len(ids)}I", *ids))


def test_all_reports_run_without_library_on_workers(reported):
    assert all(map(reported[1], ["pipeline", *REPORTS_WITH_SQL, *REPORTS_WITHOUT_SQL]))


@pytest.mark.parametrize(
    ("name", "modulus", "remainder"),
    [("toxicity_scores", 5, 0), ("quality_scores", 3, 1)],
)
def test_score_report_assigns_holdout_by_doc_id_hash(
    reported, name, modulus, remainder
):
    rows, read_report = reported
    assert read_report(name)[0].__fields__ == [
        "doc_id",
        "held_out",
        "score",
        "predicted",
    ]
    assert to_multiset(row[:2] for row in read_report(name)) == to_multiset(
        (doc_id, crc32(str(doc_id).encode()) % modulus == remainder)
        for doc_id, _ in rows
    )


def test_quality_report_includes_base_counts(reported):
    rows, read_report = reported
    verdicts = read_report("quality_verdicts")
    assert verdicts[0].__fields__[:8] == ["doc_id", *BASE_COLUMNS, "kept"]
    assert to_multiset(row[:7] for row in verdicts) == to_multiset(
        (doc_id, *base_counts(text or "")) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_byte_dedup_report_covers_both_minimum_lengths(reported):
    rows, read_report = reported
    assert to_multiset(read_report("repeated_byte_strings")) == to_multiset(
        (*a[:3], len(a[3]), hex_digest(a[4]), b[2], len(b[3]), hex_digest(b[4]))
        for a, b in zip(
            expected_byte_repeats(rows, 400), expected_byte_repeats(rows, 200)
        )
    )
    (two_passage_row,) = (
        row for row in read_report("repeated_byte_strings") if row.doc_id == 3
    )
    assert (two_passage_row.n_spans, two_passage_row.passage_n_spans) == (1, 2)


def test_token_file_report_includes_offsets_and_checksums(reported):
    rows, read_report = reported
    encoded = [
        ids + [1]
        for ids in reference_token_ids(
            "word_bpe_49k.json", [text or "" for _, text in rows]
        )
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    assert to_multiset(read_report("stored_token_ids")) == to_multiset(
        (row[0], offset, len(ids), checksum(ids))
        for row, offset, ids in zip(rows, offsets, encoded)
    )


def test_packing_report_covers_every_token_exactly_once(reported):
    rows, read_report = reported
    encoded = reference_token_ids("byte_bpe_50k.json", [text or "" for _, text in rows])
    remaining_tokens = {row[0]: ids + [0] for row, ids in zip(rows, encoded)}
    group_and_validate_sequences(read_report("packed_pieces"), 2048)
    for piece in sorted(read_report("packed_pieces"), key=lambda piece: piece.piece):
        ids = remaining_tokens[piece.doc_id]
        assert piece.ids_crc32 == checksum(ids[: piece.length])
        remaining_tokens[piece.doc_id] = ids[piece.length :]
    assert piece.piece > 0 and not any(remaining_tokens.values())


def test_sentencepiece_report_matches_reference_library(reported):
    rows, read_report = reported
    reference_tokenizer = SentencePieceProcessor(
        str(find_tokenizer_file("piece_bpe_32k.model"))
    )
    encoded = reference_tokenizer.encode([text or "" for _, text in rows])
    assert to_multiset(read_report("sentence_pieces")) == to_multiset(
        (row[0], len(ids), ids, True, True) for row, ids in zip(rows, encoded)
    )


def test_pipeline_packs_filtered_and_deduplicated_documents(spark, write_corpus):
    rng = Random(5)
    original = generate_prose(rng, 150)
    passage = generate_prose(rng, 100)
    prefix = generate_prose(rng, 60)
    extra_texts = [
        original,
        original.replace(" ", "  ", 3),
        replace_random_words(rng, original, 1),
    ]
    extra_texts += [
        original.upper(),
        f"{prefix} {passage}",
        f"{generate_prose(rng, 70)}\n{passage}",
    ]
    packed = corpus_pipeline.run(
        spark, write_corpus(list(enumerate(extra_texts)))
    ).collect()

    group_and_validate_sequences(packed, 2048)
    lengths = {piece.doc_id: piece.length for piece in packed if piece.doc_id < 1000}
    original_tokens, trimmed_tokens = reference_token_ids(
        "byte_bpe_50k.json", [original, f"{prefix} "]
    )
    assert lengths.keys() == {0, 4, 5}
    assert (lengths[0], lengths[4]) == (
        len(original_tokens) + 1,
        len(trimmed_tokens) + 1,
    )
    high_quality_ids = {
        doc_id
        for doc_id, labels in make_labelled_corpus()[1].items()
        if labels["quality"]
    }
    assert (
        len(
            high_quality_ids
            ^ {piece.doc_id for piece in packed if piece.doc_id >= 1000}
        )
        < 5
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, documents, write_corpus, name, stage
):
    data_dir = write_corpus([])
    edge_case_df = documents(make_edge_case_documents()).selectExpr(
        "*", "cast(length(text) as long) as n_chars"
    )
    result_df = stage(spark, edge_case_df, data_dir)
    rows = result_df.collect()
    empty_df = stage(spark, edge_case_df.limit(0), data_dir)
    assert rows and empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
    if name != "best_fit_packing":
        assert result_df.dtypes == edge_case_df.dtypes
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)


def test_pipeline_removes_repeated_passages_over_fifty_words(spark, documents):
    rng = Random(7)
    passages = [generate_prose(rng, n_words) for n_words in range(51, 61)]
    rows = [
        (n, f"{generate_prose(rng, 40)} {passages[n % 10]}\n{generate_prose(rng, 40)}")
        for n in range(20)
    ]
    clean_rows = [
        (n, f"{generate_prose(rng, 80)} All rights reserved.") for n in range(20, 40)
    ]
    df = documents(rows + clean_rows).selectExpr("*", "'many' as n_chars")
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, df, "")
    texts = dict(
        trimmed_df.filter("n_chars = 'many'").select("doc_id", "text").collect()
    )
    assert all(
        0 <= len(text) - len(passages[n % 10]) - len(texts[n]) < 20 for n, text in rows
    )
    assert all(texts[n] == text for n, text in clean_rows)
