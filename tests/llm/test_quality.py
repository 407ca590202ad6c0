"""Tests for text statistics against a pure-Python reference, and for learned rules on held-out documents."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_text, create_corpus_df, words
from tests.support import get_executed_plan
from visitmill.llm import quality
from visitmill.llm.decision_list import learn_decision_list
from visitmill.llm.quality import (
    drop_low_quality,
    learn_quality_rules,
    compute_text_statistics,
)
from visitmill.runtime import create_summary_df


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_counts_capitals_digits_and_punctuation_in_mixed_script_text(spark):
    (counts,) = (
        documents(spark, ["Ab É Ω 12. ß? ٣ z#!"])
        .select(compute_text_statistics(col("text")))
        .first()
    )
    assert (counts.n_capitals, counts.n_digits, counts.n_stops, counts.n_symbols) == (
        3,
        2,
        3,
        1,
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_learned_rules_reject_unseen_corrupted_text_and_keep_clean_text(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = random.Random(13)
    # Deliberately corrupt the texts in two ways and add a little label noise.
    transforms = [str.upper, lambda text: text.replace(" ", "## "), str, str, str]
    texts = [
        transforms[n % 5](generate_text(rng, rng.randrange(40, 120)))
        for n in range(500)
    ]
    labels = [
        *((n, int((n % 5 > 1) != (n % 61 == 0))) for n in range(300)),
        (2, None),
        (None, 0),
    ]
    rules = learn_quality_rules(
        documents(spark, texts), create_corpus_df(spark, "labels", labels)
    )
    filtered_df = drop_low_quality(documents(spark, texts[300:]).repartition(2), rules)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(200) if n % 5 > 1
    ], rules
    assert "Python" not in get_executed_plan(filtered_df)
    if broadcasts:
        one_step_df = quality.learn_and_assess(
            documents(spark, texts), create_corpus_df(spark, "labels", labels)
        )
        two_step_df = quality.assess_quality(documents(spark, texts), rules).select(
            one_step_df.columns
        )
        assert sorted(one_step_df.collect()) == sorted(two_step_df.collect())


def test_sequential_covering_learns_conjunction_and_prunes_noise(spark):
    rng = random.Random(14)
    points = [
        (rng.randrange(10), rng.randrange(-5, 5), rng.random()) for _ in range(3000)
    ]
    rows = [
        (x, y, z, ((x >= 6 and y < -1) or x < 1) != (rng.random() < 0.02))
        for x, y, z in points
    ]
    train_df = create_summary_df(spark, rows, "x int, y int, z double, bad boolean")
    model = learn_decision_list(train_df, ["x", "y", "z"], col("bad"))
    assert sorted(sorted(map(str, rule)) for rule in model.rules) == [
        ["x < 0.5"],
        ["x >= 5.5", "y < -1.5"],
    ]
