"""Compression-based toxicity scoring: flag windows that compress better with a toxic dictionary than an ordinary one.

Toxic and ordinary documents share most of their vocabulary, so frequency-based dictionaries would be nearly identical.
The two zstandard dictionaries are trained on the differences instead. The toxic dictionary contains marker words that
indicate toxic text. The ordinary dictionary contains the marker substrings that ordinary text also uses. These are
appended to the toxic dictionary too, so a non-toxic window compresses to exactly the same length with both.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, log

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    inline,
    least,
    left,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from visitmill.llm.batches import configure_arrow_batch_size
from visitmill.llm.expressions import let, map_sliding_windows, sanitize_text
from visitmill.runtime import checkpoint

MAX_FIT_DOCUMENTS = 4_000
MAX_MARKERS = 2_000
WINDOW_BYTES = 60
OVERLAP_BYTES = 14
# Windows are bucketed by the number of bytes the toxic dictionary saves, from 1 up to this cap.
MAX_SAVING = 8

_MAX_MARKER_LENGTH = 24
_MIN_STEM_LENGTH = 4
_WORDS_PER_TASK = 50_000
# zstandard skips matching in a block's last bytes, and stores a block uncompressed unless it saves several bytes.
# Padding each window avoids both behaviours, so every saved byte is reflected in the output size.
_PADDING = b"\x01" * 24
_BINS_PER_LOG_UNIT = 8
_REGULARISATION_STRENGTH = 0.1


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Calibration:
    """Minimum bytes saved to flag a window as suspect, and logistic regression weights that map counts to a score."""

    threshold: int
    weights: tuple[float, ...]

    def score(self, savings: Column) -> Column:
        """Return the probability that a text is toxic, given its ``compute_window_savings`` output."""
        n_suspect = savings[self.threshold]
        n_windows = savings[0]
        features = [
            lit(1.0),
            (n_suspect > 0).cast("double"),
            log1p(n_suspect),
            log1p(n_windows),
        ]
        return 1 / (
            1
            + exp(
                -sum(
                    weight * feature for weight, feature in zip(self.weights, features)
                )
            )
        )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and keep only letters and digits, with a single space before, between and after words."""
    return regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " "
    )


def _prepare_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("is_toxic"))


def train_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_FIT_DOCUMENTS,
    max_markers: int = MAX_MARKERS,
) -> CompressionDictionaries:
    """Train the dictionaries on up to ``max_documents`` documents per class, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Values other than 0 and 1 are ignored, and conflicting labels
    resolve to 1. The toxic dictionary holds up to ``max_markers`` words. If either class has no examples, the
    dictionaries are identical.
    """
    valid_labels = checkpoint(_prepare_labels(labels))
    sample_order = [xxhash64("doc_id"), "doc_id"]
    toxic, ordinary = (
        valid_labels.filter(condition).orderBy(*sample_order).limit(max_documents)
        for condition in ("is_toxic", "NOT is_toxic")
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(toxic.union(ordinary)), "doc_id"
    )
    vocabulary = checkpoint(_count_word_contexts(sample))
    markers = []
    substrings = []
    n_words, n_toxic, n_ordinary = vocabulary.agg(
        F.count("*"), F.sum("n_toxic"), F.sum("n_ordinary")
    ).first()
    if n_toxic and n_ordinary:
        vocabulary = vocabulary.coalesce(ceil(n_words / _WORDS_PER_TASK))
        prior = n_toxic / (n_toxic + n_ordinary)
        if markers := _select_marker_words(
            vocabulary, prior, log(n_words), max_markers
        ):
            substrings = _find_non_toxic_substrings(vocabulary, prior, markers)
    shared = "\0".join(["", *substrings, "\0" * 8])
    return CompressionDictionaries(
        ("\0".join(markers) + shared).encode(), shared.encode()
    )


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count the distinct contexts of each space-padded ``word`` per class, as ``n_toxic`` and ``n_ordinary``.

    Many near-duplicates of one toxic document would make all of its words look toxic. To prevent this, documents are
    deduplicated by the MinHash of their shingles, and word occurrences by their two neighbouring words.
    """
    texts = sample.select("is_toxic", _normalise_text(sanitize_text()).alias("text"))
    minhash = let(
        split("text", " "),
        lambda words: array_min(map_sliding_windows(words, 5, xxhash64)),
    )
    texts = texts.withColumn("family", coalesce(minhash, xxhash64("text")))
    deduplicated = texts.groupBy("is_toxic", "family").agg(F.min("text").alias("text"))

    def build_context(before: Column, word: Column, after: Column) -> Column:
        return struct(
            concat(lit(" "), word, lit(" ")).alias("word"),
            F.hash(before, after).alias("context"),
        )

    contexts = deduplicated.select(
        "is_toxic",
        inline(
            let(
                split("text", " "),
                lambda words: map_sliding_windows(words, 3, build_context),
            )
        ),
    )
    contexts = contexts.filter(F.length("word") <= _MAX_MARKER_LENGTH).distinct()
    return contexts.groupBy("word").agg(
        count_if("is_toxic").alias("n_toxic"),
        count_if(~col("is_toxic")).alias("n_ordinary"),
    )


def _sum_counts_by_key(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_ordinary").alias("n_ordinary")
    )


def _has_toxic_bias(prior: float) -> Column:
    """Check if a term is at least eight times as frequent in toxic text. ``prior`` is the toxic share of all text."""
    return col("n_toxic") * (1 - prior) >= col("n_ordinary") * prior * 8


def _select_marker_words(
    vocabulary: DataFrame, prior: float, min_llr: float, max_markers: int
) -> list[str]:
    """Select toxic words whose stem has a significant toxic bias, measured by log-likelihood ratio (LLR)."""
    lengths = sequence(least(lit(_MIN_STEM_LENGTH), F.length("word")), F.length("word"))
    stemmed = vocabulary.withColumn(
        "stem", explode(transform(lengths, lambda length: left("word", length)))
    )

    n_toxic = col("n_toxic")
    n_ordinary = col("n_ordinary")
    toxic_rate = n_toxic / (n_toxic + n_ordinary)
    llr = n_toxic * F.log(toxic_rate / prior) + coalesce(
        n_ordinary * F.log((1 - toxic_rate) / (1 - prior)), lit(0)
    )
    significant_stems = (
        _sum_counts_by_key(stemmed, "stem")
        .filter(_has_toxic_bias(prior) & (llr >= min_llr))
        .select("stem")
    )
    words = stemmed.filter(_has_toxic_bias(prior) & (n_toxic > 1)).join(
        significant_stems, "stem", "left_semi"
    )
    top_words = (
        words.select("word", "n_toxic")
        .distinct()
        .orderBy(desc("n_toxic"), "word")
        .limit(max_markers)
    )
    return [row.word for row in top_words.collect()]


def _find_non_toxic_substrings(
    vocabulary: DataFrame, prior: float, markers: Sequence[str]
) -> list[str]:
    """Return the maximal substrings of the markers that have no toxic bias themselves."""

    def count_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        toxic_counts = Counter()
        ordinary_counts = Counter()
        for marker in markers:
            for start, end in combinations(range(len(marker) + 1), 2):
                if end - start > 1:
                    automaton.add_word(marker[start:end], marker[start:end])
        automaton.make_automaton()
        for batch in batches:
            for word, n_toxic, n_ordinary in zip(*batch.to_pydict().values()):
                for _, substring in automaton.iter(word):
                    toxic_counts[substring] += n_toxic
                    ordinary_counts[substring] += n_ordinary
        if toxic_counts:
            columns = [
                list(toxic_counts),
                list(toxic_counts.values()),
                list(ordinary_counts.values()),
            ]
            yield pa.record_batch(columns, names=["word", "n_toxic", "n_ordinary"])

    totals = _sum_counts_by_key(
        vocabulary.mapInArrow(count_substrings, vocabulary.schema), "word"
    )
    non_toxic = {row.word for row in totals.filter(~_has_toxic_bias(prior)).collect()}
    return sorted(
        non_toxic
        - {
            shorter
            for substring in non_toxic
            for shorter in (substring[1:], substring[:-1])
        }
    )


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        search_log=6,
        hash_log=16,
        chain_log=16,
        window_log=14,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def compute_window_savings(
    text: Column, dictionaries: CompressionDictionaries
) -> Column:
    """Return an array of window counts: the total, then those where the toxic dictionary saves at least 1, 2, ... bytes.

    Windows overlap and cover the entire text. The counts are cumulative. An empty text counts as one window.
    """

    @arrow_udf("array<bigint>")
    def compute_savings(texts: pa.Array) -> pa.Array:
        compress_toxic = _build_compressor(dictionaries.toxic)
        compress_ordinary = _build_compressor(dictionaries.ordinary)

        def count_windows(content: bytes) -> list[int]:
            starts = range(
                0, max(len(content) - OVERLAP_BYTES, 1), WINDOW_BYTES - OVERLAP_BYTES
            )
            windows = (
                content[start : start + WINDOW_BYTES] + _PADDING for start in starts
            )
            bytes_saved = np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            return (
                np.bincount(bytes_saved.clip(0, MAX_SAVING), minlength=MAX_SAVING + 1)[
                    ::-1
                ]
                .cumsum()[::-1]
                .tolist()
            )

        return pa.array(
            [count_windows(content.as_py()) for content in texts], pa.list_(pa.int64())
        )

    return compute_savings(_normalise_text(text).cast("binary"))


def calibrate(doc_savings: DataFrame, labels: DataFrame) -> Calibration:
    """Select the threshold and weights that best fit the labels of all ``doc_savings`` rows (doc_id, savings).

    Each threshold's regression is fitted to a log-binned histogram, which bounds the data collected to the driver.
    """
    labelled = doc_savings.join(_prepare_labels(labels), "doc_id").select(
        "is_toxic", "savings", posexplode("savings")
    )
    binned = (
        F.round(log1p(count) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
        for count in (col("col"), col("savings")[0])
    )
    histogram = (
        labelled.filter("pos > 0")
        .groupBy("pos", *binned)
        .agg(count_if("is_toxic"), F.count("*"))
    )
    bins = np.array(sorted(histogram.collect()), dtype=float).reshape(-1, 5)

    fits = []
    for threshold in range(1, MAX_SAVING + 1):
        # Always add one empty non-toxic example so that nothing is classified as toxic when there are no labels.
        _, log_suspect, log_windows, n_toxic, n_total = np.vstack(
            [bins[bins[:, 0] == threshold], [0, 0, log(2), 0, 1]]
        ).T
        features = np.column_stack(
            [np.ones(len(log_suspect)), log_suspect > 0, log_suspect, log_windows]
        )
        fits.append((*_fit_logistic_regression(features, n_toxic, n_total), threshold))
    _, weights, threshold = min(fits)
    return Calibration(threshold, weights)


def _fit_logistic_regression(
    features: np.ndarray, n_positive: np.ndarray, n_total: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Return the minimum L2-regularised loss and its weights, using Newton's method with a step-halving line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            n_total @ np.logaddexp(0, logits)
            - n_positive @ logits
            + _REGULARISATION_STRENGTH / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            n_total * probs * (1 - probs)
        ) @ features + _REGULARISATION_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            features.T @ (n_total * probs - n_positive)
            + _REGULARISATION_STRENGTH * weights,
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(next_weights) >= loss(weights) - 1e-9:
            return loss(weights), tuple(weights.tolist())
        weights = next_weights


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_FIT_DOCUMENTS
) -> DataFrame:
    """Train on ``labels`` and return ``doc_id``, ``score``, ``n_windows`` and ``n_suspect`` for each row of ``docs``.

    Scores range from 0 to 1 and depend only on the text, so duplicate rows get the same score. Null and empty texts
    score like a short text with no suspect windows. ``max_documents`` only limits dictionary training; calibration
    uses every labelled document. To score other corpora later, save the results of ``train_dictionaries`` and
    ``calibrate`` and select ``calibration.score(compute_window_savings(text, dictionaries))``.
    """
    configure_arrow_batch_size(docs.sparkSession)
    dictionaries = train_dictionaries(docs, labels, max_documents)
    doc_savings = checkpoint(
        docs.select(
            "doc_id",
            compute_window_savings(sanitize_text(), dictionaries).alias("savings"),
        )
    )
    calibration = calibrate(doc_savings, labels)
    savings = col("savings")
    return doc_savings.select(
        "doc_id",
        calibration.score(savings).alias("score"),
        savings[0].alias("n_windows"),
        savings[calibration.threshold].alias("n_suspect"),
    )
