"""End-to-end pipeline tests, and tests of each stage and operator on edge-case and empty tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    create_corpus_df,
    write_corpus,
)
from visitmill.llm.quality import assess_quality
from visitmill.llm.tables import TABLE_SCHEMAS
from visitmill.runtime import map_concurrently

RNG = random.Random(21)
A, B, C, LONG = (generate_text(RNG, n_words) for n_words in (50, 50, 50, 1500))
# Covers a duplicate row, an id with two texts, null ids and an all-null row.
EDGE_CASE_ROWS = [
    (1, A),
    (1, A),
    (1, B),
    (None, B),
    (None, C),
    (2, None),
    (3, ""),
    (None, None),
    (4, LONG),
]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [(1, A), (1, A), (1, B), (None, B), (None, C), (4, LONG)],
    "exact_dedup": [(1, A), (1, B), (None, C), (2, None), (4, LONG)],
    "simhash_dedup": [(1, A), (1, B), (None, C), (2, None), (4, LONG)],
    "curriculum_mix": [(1, A), (1, A), (1, B), (None, B), (None, C), (4, LONG)],
}


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [generate_text(RNG, 60) for _ in range(60)]
    # Add deliberately corrupted texts, followed by an exact duplicate and a near duplicate.
    texts += [
        *(generate_text(RNG, 60).replace(" ", " | ") for _ in range(20)),
        "short",
        f"{texts[0]} ",
        texts[1].capitalize(),
    ]
    docs = [
        (n, text, "xx", "a" if n % 6 == 0 else "b", len(text))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 60)) for n in range(30, 75)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, tmp_path):
    encoded_rows = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == list(TABLE_SCHEMAS["documents"]) for df in stage_dfs)
    quality_ids, exact_ids, simhash_ids, mixed_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (quality_ids, exact_ids, simhash_ids) == (
        [*range(60), 81, 82],
        [*range(1, 60), 81, 82],
        [*range(1, 60), 81],
    )
    assert set(mixed_ids) < set(simhash_ids)
    assert Counter(Counter(mixed_ids).values()) == {3: 9, 1: 33}
    assert sorted(row.doc_id for row in encoded_rows if row.round_trip) == mixed_ids
    written_ids = pq.read_table(sorted(tmp_path.glob("curriculum_mix/part-*")))[
        "doc_id"
    ].to_pylist()
    assert sorted((row.position, row.doc_id) for row in encoded_rows) == list(
        enumerate(written_ids)
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_stages_handle_edge_case_rows(spark, corpus_dir):
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", EDGE_CASE_ROWS)
    )

    def check_stage(name):
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
        assert result_df.columns == docs.columns, name
        expected = [
            (*row, None, None, None, *CONFLICTING_COLUMN_NAMES)
            for row in EXPECTED_ROWS_BY_STAGE[name]
        ]
        assert Counter(map(tuple, result_df.collect())) == Counter(expected), name

    map_concurrently(spark, check_stage, EXPECTED_ROWS_BY_STAGE)
