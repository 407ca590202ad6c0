"""Tests for batched Viterbi segmentation against the sentencepiece library and a brute-force search."""

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from visitmill.llm.pieces import SPACE_MARKER, PieceModel
from visitmill.llm.viterbi import NO_PIECE, Segmenter


def generate_piece_scores(rng):
    pieces = {
        "".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(50)
    } | set("abé")
    return {piece: -1 - 5 * rng.random() for piece in sorted(pieces)}


def test_unigram_search_finds_most_likely_segmentation():
    rng = random.Random(17)
    scores = generate_piece_scores(rng)
    pieces = [None, *scores]

    def find_best_score(word):
        prefixes = (piece for piece in scores if word.startswith(piece))
        return max(
            (
                scores[prefix] + find_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = ["".join(rng.choices("abé", k=9)) for _ in range(100)]
    lengths = np.array([rng.randint(1, 9) for _ in words])
    segmenter = Segmenter(
        {piece: pieces.index(piece) for piece in scores},
        np.array([0, *scores.values()]),
        0,
        False,
    )
    segmentations = segmenter.segment(
        np.array([list(map(ord, word)) for word in words], np.uint32), lengths
    )
    for word, length, ids in zip(words, lengths, segmentations):
        path = [pieces[piece_id] for piece_id in ids if piece_id != NO_PIECE]
        assert ("".join(path), sum(map(scores.get, path))) == (
            word[:length],
            pytest.approx(find_best_score(word[:length])),
        )


def test_unigram_model_without_byte_fallback_matches_sentencepiece():
    rng = random.Random(18)

    def serialize(piece, score, piece_type):
        fields = (
            b"\x0a"
            + bytes([len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return b"\x0a" + bytes([len(fields)]) + fields

    # Build the model protobuf by hand: the unknown piece, followed by normal pieces.
    scores = generate_piece_scores(rng) | {
        SPACE_MARKER: -2.5,
        f"{SPACE_MARKER}a": -3.25,
    }
    model_proto = serialize("<unk>", 0, 2) + b"".join(
        serialize(piece, score, 1) for piece, score in scores.items()
    )
    texts = ["".join(rng.choices("aabbéé ?!", k=rng.randrange(14))) for _ in range(500)]
    actual = PieceModel(model_proto).encode(pa.array(texts))
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    # Ignore order, since permutations of the same pieces are equally likely.
    assert list(map(sorted, actual.to_pylist())) == list(map(sorted, expected))
