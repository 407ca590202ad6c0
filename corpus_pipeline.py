"""Corpus pipeline from raw documents to training tokens: quality filter, exact and near dedup, mixing, tokenization.

Each stage takes the session, the previous stage's output and the data directory. All but the last return input rows
with every column preserved, regardless of its name. Null text is treated as empty, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from visitmill.llm.exact_dedup import drop_exact_duplicates
from visitmill.llm.jobs import PIECE_MODEL, tokenizer_file
from visitmill.llm.mixing import mix_sources, assign_round_robin_schedules
from visitmill.llm.pieces import encode_pieces
from visitmill.llm.quality import drop_low_quality, learn_quality_rules
from visitmill.llm.simhash import drop_near_duplicates
from visitmill.llm.tables import read_table, select_texts_with_position
from visitmill.sources.storage import claim_output_folder, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or rejected by rules learned from the labels in ``sf_dir``."""
    rules = learn_quality_rules(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, rules)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text ignoring whitespace, including identical rows. Keep the longest text, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source mix and sort them in curriculum order. Each appears zero to three times."""
    return mix_sources(docs, assign_round_robin_schedules(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's ``position`` in the training stream and its SentencePiece ids, with a round-trip check."""
    return encode_pieces(
        select_texts_with_position(docs),
        tokenizer_file(PIECE_MODEL),
        keys=["doc_id", "position"],
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("curriculum_mix", mix),
    ("piece_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet under the stage's name."""
    output_root = claim_output_folder(spark, out_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
