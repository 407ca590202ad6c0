"""Corpus-level SentencePiece encoding and decoding. Both are narrow transformations with no shuffle."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from visitmill.llm.batches import (
    WordCache,
    list_offsets,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_chunks,
    configure_arrow_batch_size,
)
from visitmill.llm.expressions import sanitize_text
from visitmill.llm.viterbi import NO_PIECE, Segmenter

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Segmentation takes one step per character, so longer runs with no guaranteed piece boundary (e.g. one letter
# repeated a million times) fall back to the sentencepiece library, which produces the same ids.
MAX_WORD_LENGTH = 1024

_EXACT_WIDTHS = 16
_CHARACTERS_PER_BATCH = 1 << 18
# Serialised protobuf for normalizer_spec {add_dummy_prefix: false, remove_extra_whitespaces: false}. Appending it to a
# model overrides both settings, which is required to encode a word from the middle of a text.
_PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a 04 18 00 20 00")


class PieceModel:
    """A unigram or BPE model loaded from bytes. Uses sentencepiece to read the vocabulary and normalise text."""

    def __init__(self, content: bytes) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._bare_model = sentencepiece.SentencePieceProcessor(
            model_proto=content + _PRESERVE_WHITESPACE_SPEC
        )
        self._added_prefix = (
            b" " if model.normalize("a").startswith(SPACE_MARKER) else b""
        )

        piece_ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                piece_ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(byte_ids.items())], np.int32
        )

        scores = np.array(
            [model.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        scores_are_ranks = bool((scores == scores.round()).all())
        self._segmenter = Segmenter(
            piece_ids, scores, model.unk_id(), merges=scores_are_ranks
        )
        self._cache = WordCache(self._encode_words)

        # A word boundary falls between two characters whose bytes are never adjacent in any piece.
        self._is_border = np.ones((256, 256), bool)
        self._is_border[:, 0x80:0xC0] = False
        for byte_pair in {
            pair
            for piece in map(str.encode, piece_ids)
            for pair in zip(piece, piece[1:])
        }:
            self._is_border[byte_pair] = False

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = [
            self._model.normalize(text).replace(SPACE_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]
        content = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        is_word_start = np.zeros(len(content) + 1, bool)
        is_word_start[1:-1] = self._is_border[content[:-1], content[1:]]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        ids = self._cache.ids_of(
            pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)
        )
        return ids if len(self._byte_ids) else self._with_unknown_runs_joined(ids)

    def decode(self, documents: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = documents.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
            )
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(list_offsets(documents), surfaces), b""
        ).to_pylist()
        return pa.array(
            [
                text.removeprefix(self._added_prefix).decode(errors="replace")
                for text in joined
            ],
            pa.utf8(),
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in batches bucketed by length. Long words are rare and are padded to a power of two."""
        texts = words.to_numpy(zero_copy_only=False)
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(lengths)
        widths = np.where(
            lengths <= _EXACT_WIDTHS, lengths, 2 ** np.ceil(np.log2(lengths))
        ).astype(int)
        encoded = []
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            if width > MAX_WORD_LENGTH:
                encoded.append(
                    pa.array(
                        map(self._bare_model.encode, texts[bucket]),
                        pa.list_(pa.int32()),
                    )
                )
                continue
            for rows in np.array_split(
                bucket, len(bucket) * width // _CHARACTERS_PER_BATCH + 1
            ):
                matrix = code_points.take(
                    offsets[rows, None] + np.arange(width), mode="clip"
                )
                encoded.append(
                    self._with_unknowns_spelled(
                        matrix, self._segmenter.segment(matrix, lengths[rows])
                    )
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )

    def _with_unknowns_spelled(
        self, code_points: np.ndarray, pieces: np.ndarray
    ) -> pa.ListArray:
        """Return each row's ids, applying UTF-8 byte fallback to unknown characters if the model has byte pieces."""
        needs_fallback = (pieces == self._model.unk_id()) & (len(self._byte_ids) > 0)
        n_ids = (pieces != NO_PIECE).astype(int)
        n_ids[needs_fallback] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[needs_fallback], side="right"
        )
        ids = np.repeat(pieces, n_ids.ravel())
        utf8_bytes = code_points[needs_fallback].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(needs_fallback, n_ids.ravel())] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(lengths_to_offsets(n_ids.sum(axis=1)), ids)

    def _with_unknown_runs_joined(self, documents: pa.ListArray) -> pa.ListArray:
        ids = documents.flatten().to_numpy()
        doc_indices = pc.list_parent_indices(documents).to_numpy()
        keep_mask = np.ones(len(ids), bool)
        is_unknown = ids == self._model.unk_id()
        keep_mask[1:] = ~(
            is_unknown[1:] & is_unknown[:-1] & (doc_indices[1:] == doc_indices[:-1])
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[list_offsets(documents)], ids[keep_mask]
        )


def encode_pieces(
    docs: DataFrame, model_file: str, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenise ``docs``, returning the ``keys`` columns, ``ids``, ``n_tokens`` and ``round_trip`` per row, in order.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false if the model's normalisation changes the
    text, or if the text contains the space marker U+2581. No BOS or EOS token is added, so null and empty texts have
    no ids. Rows are encoded independently, and other columns are ignored. The contents of ``model_file`` are sent to
    the executors. A model's user-defined symbols are treated as ordinary pieces.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_model = cache_per_worker(
        docs.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            ids = get_model().encode(chunk["text"])
            round_trip = pc.equal(get_model().decode(ids), chunk["text"])
            encoded = {
                "ids": ids,
                "n_tokens": np.diff(list_offsets(ids)),
                "round_trip": round_trip,
            }
            yield pa.record_batch({key: chunk[key] for key in keys} | encoded)

    texts = docs.select(*keys, sanitize_text().alias("text"))
    token_schema = StructType.fromDDL(
        "ids array<int>, n_tokens bigint, round_trip boolean"
    )
    return texts.mapInArrow(
        encode, StructType([*texts.drop("text").schema, *token_schema])
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` array into a ``text`` column, replacing any existing column of that name.

    A null array decodes to an empty string. Control ids are dropped, null and out-of-vocabulary ids decode as the
    unknown piece, and byte pieces that are invalid UTF-8 decode to U+FFFD.
    """
    configure_arrow_batch_size(encoded.sparkSession)
    get_model = cache_per_worker(
        encoded.sparkSession, PieceModel, Path(model_file).read_bytes()
    )

    @arrow_udf("string")
    def decode(documents: pa.Array) -> pa.Array:
        return get_model().decode(documents)

    return encoded.withColumn("text", decode("ids"))
