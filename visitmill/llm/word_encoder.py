"""Fast batch text encoding that produces the same token ids as the underlying Hugging Face tokenizer."""

import re
from array import array
from collections.abc import Callable
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from visitmill.llm.batches import WordCache

_WHITESPACE_PROBE_TEXT = "It's two  words,\tand 12 more.\n\nNaïve (end) "
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN_LETTERS}]+)([{_TRAILING_PUNCTUATION}]?)")


def text_encoder(definition: str) -> Callable[[pa.StringArray], pa.ListArray]:
    """Build an encoder from texts to token ids. If the tokenizer discards whitespace, ids are cached per word."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_encoder = partial(_encode_with_full_pipeline, tokenizer)
    if full_encoder(_WHITESPACE_PROBE_TEXT) != list(
        chain.from_iterable(map(full_encoder, _WHITESPACE_PROBE_TEXT.split()))
    ):
        return partial(_encode_batch, full_encoder)
    cache = WordCache(
        partial(_encode_batch, _build_fast_encoder(tokenizer) or full_encoder)
    )
    return lambda texts: cache.ids_of(pc.ascii_split_whitespace(texts))


def _encode_with_full_pipeline(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_batch(
    encode: Callable[[str], list[int]], texts: pa.StringArray
) -> pa.ListArray:
    ids, offsets = array("i"), [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids.fromlist(encode(text))
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.array(offsets, np.int32), np.asarray(ids))


def _build_fast_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]] | None:
    """Return an encoder that passes plain words directly to the tokenizer's model, or None if the ids would differ.

    Normalization and pre-tokenization take about 75% of the time per word, but usually only map individual characters
    and split off trailing punctuation. The fast path is checked against the full pipeline on every letter-letter and
    letter-punctuation pair.
    """
    plain_characters = set(_LATIN_LETTERS + _TRAILING_PUNCTUATION)
    if any(
        set(token.content) <= plain_characters
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return None

    def preprocess_letter(letter: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer is not None
            else letter
        )
        if tokenizer.pre_tokenizer is None:
            return normalized
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = {
        ord(letter): preprocess_letter(letter) for letter in _LATIN_LETTERS
    }
    tokenize = tokenizer.model.tokenize
    punctuation_ids = {
        suffix: _encode_with_full_pipeline(tokenizer, suffix)
        for suffix in ("", *_TRAILING_PUNCTUATION)
    }

    def encode(word: str) -> list[int]:
        if match := _PLAIN_WORD_PATTERN.fullmatch(word):
            return [
                token.id for token in tokenize(match[1].translate(translation_table))
            ] + punctuation_ids[match[2]]
        return _encode_with_full_pipeline(tokenizer, word)

    all_pairs = "".join(chain.from_iterable(product(_LATIN_LETTERS, repeat=2)))
    probe_words = [all_pairs, *map("".join, product(_LATIN_LETTERS, punctuation_ids))]
    return (
        encode
        if all(
            encode(word) == _encode_with_full_pipeline(tokenizer, word)
            for word in probe_words
        )
        else None
    )
