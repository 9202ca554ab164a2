"""Test that per-word encoding produces the same token IDs as full-text encoding."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from cinetill.llm import tokenizing
from cinetill.llm.arrays import Ragged
from cinetill.llm.tokenizing import Encoder, WordCache, find_tokenizer_file

_SPACES = "     \n\n\n\t\r\x1c\x85\xa0\u2003\u2028\u3000▁"
_TEXT_FRAGMENTS = [*_SPACES, *"\u0301\0aáéÁΣİ東🎬7.,-'", "'s", "the", "<|endoftext|>"]


def awkward_texts(seed: int, count: int = 3000) -> list[str]:
    """Generate random strings that mix Unicode whitespace, accents and scripts."""
    rng = Random(seed)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def reference_token_ids(vocabulary: str, texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(find_tokenizer_file(vocabulary)))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_under_cache_eviction(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 200_000)
    encoder = Encoder(Tokenizer.from_file(str(find_tokenizer_file(vocabulary))))
    assert encoder._by_word
    for texts in [[""], *map(awkward_texts, range(4))]:
        assert [
            ids.tolist() for ids in encoder(pa.array(texts))
        ] == reference_token_ids(vocabulary, texts)


def test_full_cache_evicts_rare_words_and_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 20_000)
    cache_misses = []

    def record_misses(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return words

    cache = WordCache(record_misses)
    for batch in range(50):
        words = [*(f"rare-{batch}-{n}" for n in range(100)), "common"]
        actual = cache(Ragged.of_texts(pa.array(words)), np.zeros(0, int))
        assert actual.to_binaries().to_pylist() == [word.encode() for word in words]
        assert cache._words.nbytes + cache._results.nbytes < 25_000
    assert cache_misses.count(b"common") == 1


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(find_tokenizer_file("byte_bpe_50k.json")))
    tokenizer.normalizer = normalizers.Strip()
    text = " one two three "
    assert (
        Encoder(tokenizer)(pa.array([text])).values.tolist()
        == tokenizer.encode(text).ids
    )
