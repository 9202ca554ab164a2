"""Test that token files round-trip the tokenizer's output, ordered by document ID."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetill.llm.frames import BLOCK_SIZE, decode_blocks, encode_blocks
from cinetill.llm.token_files import (
    MANIFEST,
    ShardReader,
    read_token_files,
    write_token_files,
)
from cinetill.llm.tokenizing import TOKEN_DTYPE, find_tokenizer_file
from tests.llm.corpora import make_edge_case_documents
from tests.llm.test_tokenizing import reference_token_ids
from tests.support import to_multiset

VOCABULARY_FILE = "word_bpe_49k.json"


def write(df, output_dir) -> None:
    write_token_files(
        df, str(output_dir), find_tokenizer_file(VOCABULARY_FILE), end_id=1
    )


def test_edge_case_documents_round_trip_in_doc_id_order(
    spark, documents, many_partitions, tmp_path
):
    rows = make_edge_case_documents()
    output_dir = tmp_path / "100% tokens"
    write(documents(rows), output_dir)
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "00000000-lost.pfor").write_bytes(b"half a block")
    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    encoded = reference_token_ids(VOCABULARY_FILE, [row[1] or "" for row in rows])
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids) for row in stored_rows
    ) == to_multiset(
        (row[0], len(ids) + 1, np.array([*ids, 1], TOKEN_DTYPE).tobytes())
        for row, ids in zip(rows, encoded)
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert len(json.loads((output_dir / MANIFEST).read_text())["shards"]) > 3


def test_shard_reader_supports_random_access(documents, tmp_path):
    text = " ".join(map(str, range(1000)))
    write(documents([(1, text)]), tmp_path)
    (ids,), (path,) = reference_token_ids(VOCABULARY_FILE, [text]), tmp_path.glob(
        "*.pfor"
    )
    with pa.OSFile(str(path)) as file:
        for start, end in [
            (0, 1),
            (BLOCK_SIZE, 2 * BLOCK_SIZE),
            (BLOCK_SIZE - 1, 900),
            (BLOCK_SIZE, BLOCK_SIZE),
        ]:
            assert ShardReader(file).tokens(start, end).tolist() == ids[start:end]
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(path.read_bytes()[:-3]))


def test_empty_dataset_round_trips_and_cannot_be_overwritten(
    spark, documents, tmp_path
):
    write(documents([]), tmp_path)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(documents([(1, "later")]), tmp_path)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)), min_size=1
    ),
    st.integers(1, 40),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip_at_every_bit_width(values, repeats, percentile):
    ids = np.array(values * repeats, TOKEN_DTYPE)
    assert (
        decode_blocks(encode_blocks(ids, percentile))[: len(ids)].tolist()
        == ids.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    ids = 40_000 + np.arange(BLOCK_SIZE) % 8
    ids[5] = 40_000 + 2**20
    header, bit_planes, exception = np.split(
        encode_blocks(ids, 90).values, [7, 7 + 3 * BLOCK_SIZE // 8]
    )
    assert header.tobytes() == (40_000).to_bytes(4, "little") + bytes([3, 1, 3])
    assert bit_planes.any() and exception.tobytes() == bytes([5]) + (2**17).to_bytes(
        3, "little"
    )
