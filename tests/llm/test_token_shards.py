"""Tests that compare written token shards with the tokenizer's output on whole texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from visitmill.llm.batches import WordCache

RNG = random.Random(2)
# The first text contains the EOS id (1) as an ordinary token.
TEXTS = [
    'say "&" twice',
    *EDGE_CASE_TEXTS,
    *(generate_text(RNG, n_words) for n_words in (3, 40, 6000, 900, 1)),
]


def test_word_cache_resets_when_full_without_changing_results():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode, max_bytes=100)
    for texts in ([["a", "bc", "a"], []], [["bc", "d" * 99]], [["", "a"]]):
        assert cache.ids_of(pa.array(texts)).to_pylist() == [
            list("".join(text).encode()) for text in texts
        ]
    assert cache_misses == ["a", "bc", "d" * 99, "", "a"]
