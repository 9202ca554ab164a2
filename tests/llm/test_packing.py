"""Test that packing preserves token ids and uses a near-minimal number of contiguous sequences."""

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest

from cinetill.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_split
from cinetill.llm.tokenizing import TOKEN_DTYPE, find_tokenizer_file
from tests.llm.corpora import make_edge_case_documents
from tests.llm.test_tokenizing import reference_token_ids
from tests.support import to_multiset

VOCABULARY_FILE = "byte_bpe_50k.json"


def group_and_validate_sequences(packed: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence, asserting each is contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_splits_packs_and_assembles_edge_case_documents(documents):
    rows = [*make_edge_case_documents(), (601, " a" * 2047), (602, " a" * 2048)]
    expected = []
    for row, ids in zip(
        rows, reference_token_ids(VOCABULARY_FILE, [row[1] or "" for row in rows])
    ):
        ids = np.array([*ids, 0], TOKEN_DTYPE)
        spans = pairwise([0, *reversed(range(len(ids), 0, -2048))])
        expected += [
            (row[0], n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(spans)
        ]
    packed = pack_best_fit(
        tokenize_and_split(
            documents(rows), find_tokenizer_file(VOCABULARY_FILE), end_id=0
        )
    )
    assert to_multiset(
        packed, "doc_id", "piece", "start", "length", "ids"
    ) == to_multiset(expected)
    assert to_multiset(assemble_sequences(packed)) == to_multiset(
        (sequence_id, b"".join(p.ids for p in pieces), [p.offset for p in pieces])
        for sequence_id, pieces in group_and_validate_sequences(
            packed.collect(), 2048
        ).items()
    )


@pytest.mark.parametrize(
    "length",
    [
        lambda rng: min(int(rng.lognormvariate(6.3, 0.9)) + 1, 2048),
        lambda rng: rng.choice([1, 600, 1025]),
        lambda rng: 1,
    ],
)
def test_sequence_count_is_close_to_sequential_best_fit(frame, many_partitions, length):
    rng = Random(1)
    lengths = [length(rng) for _ in range(5000)]
    packed = pack_best_fit(frame("length int", zip(lengths))).collect()
    assert sorted(piece.length for piece in packed) == sorted(lengths)
    assert len(
        group_and_validate_sequences(packed, 2048)
    ) <= 1.01 * count_best_fit_bins(lengths, 2048)


def test_assigns_pieces_to_best_fit_bins_longest_first(frame):
    pieces = frame(
        "length int, size string, offset int", [(n, "s", 5) for n in (7, 6, 9, 3, 2, 1)]
    )
    packed = pack_best_fit(pieces, capacity=10)
    assert packed.columns == ["length", "size", "sequence_id", "offset"]
    sequences = group_and_validate_sequences(packed.collect(), 10).values()
    assert sorted([p.length for p in pieces] for pieces in sequences) == [
        [6, 2],
        [7, 3],
        [9, 1],
    ]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(frame, length):
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_best_fit(frame("length int", [(length,)]), capacity=10)


def test_empty_input_returns_no_rows(documents):
    assert (
        pack_best_fit(
            tokenize_and_split(
                documents([]), find_tokenizer_file(VOCABULARY_FILE), end_id=0
            )
        ).collect()
        == []
    )
