"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map and index directly.

A shard is an Arrow IPC file: a stream of record batches followed by a footer for random access. Documents are
concatenated and split into sequences; only the last sequence of a shard is padded. Each row is one sequence:

- ``input_ids``: a fixed-size list of uint16, or uint32 if the vocabulary requires it.
- ``attention_mask``: a fixed-size list of booleans, false for padding.
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets.

The ``manifest`` Parquet table next to the shards lists them in order. Each task attempt writes its own file and only
the committed attempt is listed, so a lost executor can leave an orphaned file but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from visitmill.llm.batches import (
    list_offsets,
    cache_per_worker,
    iter_text_chunks,
    configure_arrow_batch_size,
)
from visitmill.llm.expressions import sanitize_text
from visitmill.llm.word_encoder import text_encoder
from visitmill.runtime import checkpoint
from visitmill.sources.storage import locate, claim_output_folder, write_table

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256


class Shard:
    """Reader for the shard at a URI. ``shard[i]`` returns a sequence's ids and mask, zero-copy for local files."""

    def __init__(self, uri: str) -> None:
        file_system, path = _resolve_filesystem(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        self._file = pa.ipc.open_file(
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        n_full_batches = self._file.num_record_batches - 1
        self._n_sequences = n_full_batches * SEQUENCES_PER_BATCH + len(
            self._file.get_batch(n_full_batches)
        )

    def __len__(self) -> int:
        return self._n_sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        batch_index, row = divmod(range(len(self))[index], SEQUENCES_PER_BATCH)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._file.get_batch, range(self._file.num_record_batches))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so that tasks resolve it to the same location as Spark."""
    file_system, path = locate(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _pack_sequences(
    documents: Iterable[tuple[pa.Array, pa.ListArray]],
    seq_len: int,
    eos_id: int,
    id_type: type,
) -> Iterator[pa.RecordBatch]:
    """Pack chunks of (document ids, token ids) into fixed-size record batches. The last batch may be smaller."""
    batch_size = seq_len * SEQUENCES_PER_BATCH
    ids = np.empty(0, id_type)
    doc_ends = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for chunk_doc_ids, encoded in documents:
        offsets = list_offsets(encoded)[1:]
        doc_ends = np.concatenate(
            [doc_ends, len(ids) + offsets + np.arange(1, len(offsets) + 1)]
        )
        ids = np.concatenate(
            [
                ids,
                np.insert(
                    encoded.flatten().to_numpy().astype(id_type), offsets, eos_id
                ),
            ]
        )
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        while len(ids) >= batch_size:
            n_complete = np.searchsorted(doc_ends, batch_size, side="right")
            yield _build_record_batch(
                ids[:batch_size], doc_ends[:n_complete], doc_ids[:n_complete], seq_len
            )
            ids = ids[batch_size:]
            doc_ends = doc_ends[n_complete:] - batch_size
            doc_ids = doc_ids[n_complete:]
    if len(ids):
        yield _build_record_batch(ids, doc_ends, doc_ids, seq_len)


def _build_record_batch(
    ids: np.ndarray, doc_ends: np.ndarray, doc_ids: pa.Array, seq_len: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    doc_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, seq_len), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                doc_offsets, pa.array((doc_ends - 1) % seq_len + 1, pa.int32())
            ),
        }
    )


def write_token_shards(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    out_dir: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> str:
    """Tokenize each full text, append the EOS token ``end_id``, write shards in ``doc_id`` order and return the folder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose content is sent to the executors. The output folder must be on
    a file system that PyArrow supports. A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort
    last, ties are broken by text hash, and duplicates are preserved. Empty input produces an empty manifest. The
    manifest columns are ``shard``, ``file``, ``n_sequences``, ``n_tokens`` and ``first_token``.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be at least 1 and end_id at least 0")
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    configure_arrow_batch_size(spark)
    folder = claim_output_folder(spark, out_dir, "token_shards")
    uri = _qualify_uri(spark, folder)
    get_encoder = cache_per_worker(spark, text_encoder, tokenizer_json)
    id_type = (
        np.uint16
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else np.uint32
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (chunk["doc_id"], get_encoder()(chunk["text"]))
            for chunk in iter_text_chunks(batches)
        )
        sequences = _pack_sequences(documents, sequence_length, end_id, id_type)
        if (first_batch := next(sequences, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        entry = {
            "shard": shard_id,
            "file": f"shard-{shard_id:06}-{uuid.uuid4().hex}.arrow",
            "n_sequences": 0,
            "n_tokens": 0,
        }
        file_system, path = _resolve_filesystem(f"{uri}/{entry['file']}")
        with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                entry["n_sequences"] += len(batch)
                entry["n_tokens"] += batch["attention_mask"].flatten().true_count
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = docs.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).repartitionByRange(*sort_keys)
    shards = checkpoint(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_shard,
            "shard bigint, file string, n_sequences bigint, n_tokens bigint",
        )
    )
    # There is only one row per range partition, so an unpartitioned window is safe.
    first_token = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    write_table(shards.withColumn("first_token", first_token), f"{folder}/manifest")
    return folder


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read shards as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` includes the EOS token and is packed as little-endian unsigned 32-bit integers.
    """
    uri = _qualify_uri(spark, folder)

    def read_shards(manifests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest in manifests:
            for entry in manifest.to_pylist():
                yield from _read_shard_documents(
                    Shard(f"{uri}/{entry['file']}"), entry["first_token"]
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    partitioned = manifest.repartition(max(manifest.count(), 1))
    return partitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_shard_documents(shard: Shard, start: int) -> Iterator[pa.RecordBatch]:
    ids = np.empty(0, "<u4")
    for batch in shard.batches():
        row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        doc_ends = (
            len(ids)
            + row_indices * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        ids = np.concatenate(
            [ids, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        if len(doc_ends):
            *complete_docs, ids = np.split(ids, doc_ends)
            doc_lengths = np.diff(doc_ends, prepend=0)
            columns = {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + doc_ends - doc_lengths,
                "n_tokens": doc_lengths,
            }
            yield pa.record_batch(
                columns | {"ids": [document.tobytes() for document in complete_docs]}
            )
            start += doc_ends[-1]
