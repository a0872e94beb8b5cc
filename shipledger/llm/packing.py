"""Pack documents into training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into maximum-length sequences, and the remainder by the binary decomposition of its length,
longest piece first. Each piece becomes its own sequence. Sequences are bucketed by length, and each batch is drawn
from one bucket. No sequence crosses a document boundary, no tokens are dropped, and no padding is needed.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, spark_partition_id

from shipledger.llm.arrays import to_binary_array, sizes_to_offsets, parent_indices
from shipledger.llm.corpus import prepare_documents
from shipledger.llm.tasks import (
    Columns,
    iter_text_chunks,
    map_partitions,
    stage_with_shuffle_cleanup,
)
from shipledger.llm.tokens import encoder_for

_CHUNK_BYTES = 1024**2
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, number long"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
    max_tasks: int = 2**16,
) -> DataFrame:
    """Tokenize and split documents, returning one row per piece with ``doc_id``, ``start`` (token offset), ``length``,
    ``doc_tokens``, ``token_ids`` (little-endian uint32), ``sequence_id`` and ``batch``.

    ``end_id`` is appended to each document, so a null or empty text yields one piece with only that token. Duplicate
    rows are packed separately. Sequence IDs are contiguous from 0, ordered by descending bucket length. Within a
    bucket, every ``batch`` except the last has exactly ``batch_tokens`` tokens. Token IDs never go through a shuffle.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only needs to exist on the driver. The input is coalesced to
    at most ``max_tasks`` partitions, and each task streams through its partition.
    """
    if max_length < 1 or max_length & (max_length - 1) or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens.")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(batches):
        encoder = encoder_for(tokenizer_json.value)
        bucket_counts = dict.fromkeys(_get_bucket_lengths(max_length), 0)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk["text"])
            yield _pieces(
                chunk["doc_id"],
                np.insert(token_ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                bucket_counts,
            )

    pieces = map_partitions(
        prepare_documents(docs).select("doc_id", "text").coalesce(max_tasks),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )
    pieces = stage_with_shuffle_cleanup(pieces.withColumn("part", spark_partition_id()))

    # One row per partition and bucket, so max_tasks bounds the windows and the broadcast regardless of corpus size.
    partition_counts = pieces.groupBy("length", "part").count()
    bucket_window = Window.partitionBy("length").orderBy("part")
    global_window = Window.orderBy(desc("length"), "part")
    partition_offsets = partition_counts.select(
        "length",
        "part",
        (F.sum("count").over(bucket_window) - col("count")).alias("in_bucket"),
        (F.sum("count").over(global_window) - col("count")).alias("overall"),
    )
    return pieces.join(broadcast(partition_offsets), ["length", "part"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "token_ids",
        (col("overall") + col("number")).alias("sequence_id"),
        expr(f"(in_bucket + number) * length DIV {batch_tokens}").alias("batch"),
    )


def split_into_power_of_two_pieces(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given each document's token count, return the document index and length of every piece, in token order."""
    bucket_lengths = np.array(_get_bucket_lengths(max_length))
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    return parent_indices(counts.sum(axis=1)), np.repeat(
        np.tile(bucket_lengths, len(doc_lengths)), counts.ravel()
    )


def _get_bucket_lengths(max_length: int) -> list[int]:
    return [max_length >> shift for shift in range(max_length.bit_length())]


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    bucket_counts: dict[int, int],
) -> Columns:
    """Split token IDs into pieces numbered per bucket, updating the task's running ``bucket_counts`` in place."""
    doc_idx, lengths = split_into_power_of_two_pieces(doc_lengths, max(bucket_counts))
    local_ids = np.empty(len(lengths), np.int64)
    for bucket in bucket_counts:
        piece_idx = np.flatnonzero(lengths == bucket)
        local_ids[piece_idx] = bucket_counts[bucket] + np.arange(len(piece_idx))
        bucket_counts[bucket] += len(piece_idx)
    offsets = sizes_to_offsets(lengths)
    starts = offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_idx]
    return (
        doc_ids.take(doc_idx),
        starts,
        lengths,
        doc_lengths[doc_idx],
        to_binary_array(token_ids, offsets),
        local_ids,
    )
