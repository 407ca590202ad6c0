"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from visitmill.llm.batches import configure_arrow_batch_size
from visitmill.llm.components import connected_components
from visitmill.llm.expressions import sanitize_text
from visitmill.llm.pigeonhole import N_BITS, find_hamming_edges
from visitmill.llm.survivors import mark_survivors, row_key, filter_survivors
from visitmill.operators.joins import skew_aware_left_join
from visitmill.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000


def compute_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in more than half of the XXH64 shingle hashes, after ASCII lowercasing.

    A text shorter than one shingle is treated as a single shingle. A text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content.as_py(), shingle_words) for content in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(N_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, N_BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``fingerprint``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and each connected
    component forms a group. The row with the lowest ``doc_id`` (nulls last) is kept, and only once if it is duplicated.
    Null and blank texts have fingerprint 0 and are matched like any other text. Empty input returns no rows. Texts are
    read once and never shuffled.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    configure_arrow_batch_size(docs.sparkSession)
    fingerprint = compute_fingerprint(sanitize_text(), shingle_words).alias(
        "fingerprint"
    )
    members = checkpoint(docs.select("doc_id", row_key(), fingerprint))
    components = connected_components(find_hamming_edges(members, max_distance))
    grouped = skew_aware_left_join(
        members,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        ["row_key"],
    )
    return mark_survivors(
        grouped.withColumn("root", coalesce("root", "fingerprint")), ["root"]
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, preserving all columns."""
    return filter_survivors(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
