"""Helpers for task functions that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Source = TypeVar("Source")
Built = TypeVar("Built")

CHUNK_BYTES = 2 << 20
CACHE_BYTES = 48 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a limit.

    Each batch is copied several times off-heap, so Spark's 64 MB default costs hundreds of megabytes per core.
    Spark reads the setting at execution time, so it is left in place for the rest of the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(CHUNK_BYTES))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily computes ``factory(source)`` once per Python worker and job.

    ``source`` is broadcast, so it should have a fixed size, such as the contents of a vocabulary file.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(broadcast_state.value["source"])
        return broadcast_state.value["built"]

    return get_or_create


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of a few megabytes of ``text`` to bound task memory."""
    for batch in batches:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // CHUNK_BYTES
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for chunk in map(batch.slice, starts, sizes):
            yield chunk
            # Workers outlive their tasks and would otherwise hold peak memory while the executor does other work.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


class WordCache:
    """Cache of word-to-ID encodings that calls ``encode`` only on cache misses."""

    def __init__(
        self,
        encode: Callable[[pa.StringArray], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def ids_of(self, documents: pa.ListArray) -> pa.ListArray:
        """Encode each document's words as a flat list of IDs, preserving order."""
        words = documents.flatten().cast(pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            list_offsets(ids)[list_offsets(documents)], ids.flatten()
        )

    def _look_up(self, unique_words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        # Arrow rebuilds its hash table on every call, so use the smaller array as the build side.
        match_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        if len(miss_indices):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            new_words = unique_words.take(miss_indices)
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)
