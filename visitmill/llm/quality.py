"""Quality filtering: fixed base checks on length and repetition, followed by rules learned from labelled documents.

Statistics and rules are evaluated per row with built-in expressions, so filtering needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from visitmill.llm.decision_list import DecisionList, learn_decision_list
from visitmill.llm.expressions import (
    WORD_PATTERN,
    let,
    pack_row,
    map_sliding_windows,
    unpack_row,
    sanitize_text,
    split_words,
)
from visitmill.operators.joins import fits_broadcast
from visitmill.runtime import checkpoint

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_stops": "[.!?]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}
# Matches most of a Latin-script text. Stripping it in one pass leaves little for the four count patterns to scan.
_IGNORED_CHARACTERS_PATTERN = "[a-z ]+"
_START_BITS = 32


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by ``FEATURES``. All are 0 for a text without words.

    Only lines containing a word are counted, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once.
    """

    def build_counts(stripped_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: regexp_count(stripped_text, lit(pattern))
                for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
            },
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        stripped_text = regexp_replace(text, _IGNORED_CHARACTERS_PATTERN, "")
        parts = struct(
            stripped_text.alias("marks"),
            split_words(text).alias("words"),
            lines.alias("lines"),
        )
        return let(
            parts, lambda parts: build_counts(parts.marks, parts.words, parts.lines)
        )

    return let(text, split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Only n-grams that share a hash are materialised as strings, to rule out collisions. Most texts have none.
    """

    def pack_key(ngram_hash: Column, start: Column) -> Column:
        return shiftleft(ngram_hash.cast("bigint"), _START_BITS) + start

    def materialise_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW_WORDS))
        )
        return struct(ngram.alias("words"), start.alias("start"))

    def compute_union_length(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(
                lit(REPEAT_WINDOW_WORDS), start - get(starts, i - 1)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_covered_words(hashes: Column) -> Column:
        candidates = _filter_duplicate_items(
            transform(hashes, pack_key), lambda key: shiftright(key, _START_BITS)
        )
        duplicates = _filter_duplicate_items(
            transform(candidates, materialise_ngram), lambda ngram: ngram.words
        )
        n_covered = let(
            sort_array(transform(duplicates, lambda ngram: ngram.start)),
            compute_union_length,
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    return let(
        map_sliding_windows(words, REPEAT_WINDOW_WORDS, window_hash),
        count_covered_words,
    )


def window_hash(*words: Column) -> Column:
    """Return a 32-bit hash of a window of words. Collisions do not affect the result."""
    return F.hash(*words)


def _filter_duplicate_items(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. ``key_fn`` must extract an item's leading sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            key, prev_key, next_key = map(
                key_fn, (item, get(sorted_items, i - 1), get(sorted_items, i + 1))
            )
            return (key == prev_key) | (key == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_adjacent_duplicates)


def _build_features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numer] / greatest(counts[denom], lit(1))
        for name, (numer, denom) in FEATURES.items()
    }
    return ratios | {"n_words": counts.n_words}


def _fails_base_checks(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    )


def learn_quality_rules(docs: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rejection rules from all documents that pass the base checks and have a ``quality`` of 0 or 1.

    The rules test ``FEATURES`` and the word count. A document with several labels takes the highest. No rules are
    learned unless both good and bad documents are labelled.
    """
    valid_labels = checkpoint(_prepare_labels(labels))
    # Avoid shuffling text: either compute statistics only for labelled documents, or shuffle only the counts.
    if fits_broadcast(valid_labels):
        valid_labels = broadcast(valid_labels)
        docs = docs.select("doc_id", "text").join(valid_labels, "doc_id", "left_semi")
    return _fit_rules(_compute_doc_statistics(docs), valid_labels)


def _prepare_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg((F.max("quality") == 0).alias("is_bad"))


def _compute_doc_statistics(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", compute_text_statistics(sanitize_text()).alias("counts")
    )


def _fit_rules(doc_stats: DataFrame, labels: DataFrame) -> DecisionList:
    labelled = checkpoint(doc_stats.join(labels, "doc_id"))
    features = _build_features(col("counts"))
    examples = labelled.filter(~_fails_base_checks(col("counts"))).withColumns(features)
    return learn_decision_list(examples, list(features), col("is_bad"))


def _apply_rules(counts: Column, rules: DecisionList) -> Column:
    base_failed = _fails_base_checks(counts)
    matched_rule = rules.first_match(_build_features(counts))
    assessment = counts.withField("base_failed", base_failed).withField(
        "rejected_by", matched_rule
    )
    return assessment.withField("kept", ~base_failed & matched_rule.isNull())


def _build_assessment(rules: DecisionList) -> Column:
    return let(
        compute_text_statistics(sanitize_text()),
        lambda counts: _apply_rules(counts, rules),
    )


def learn_and_assess(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules as in ``learn_quality_rules`` and apply them, computing each text's statistics only once.

    Returns ``doc_id`` and the columns added by ``assess_quality``.
    """
    doc_stats = checkpoint(_compute_doc_statistics(docs))
    rules = _fit_rules(doc_stats, _prepare_labels(labels))
    return doc_stats.select("doc_id", inline(array(_apply_rules(col("counts"), rules))))


def assess_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the ``compute_text_statistics`` counts, ``base_failed``, ``rejected_by`` (first matching rule) and ``kept``.

    A text fails the base checks if it has fewer than 10 words (including null and empty texts) or if more than 20% of
    its words are repeated. Each row is assessed on its own text only. Input columns with the same names as the added
    columns are replaced.
    """
    assessed = docs.select(pack_row(docs), inline(array(_build_assessment(rules))))
    return unpack_row(assessed, *assessed.columns[1:])


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter ``docs`` to the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return docs.filter(_build_assessment(rules)["kept"])
