"""Sequence packing by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

Each document is split into pieces according to the binary representation of its token count. Each piece is a training
sequence, and sequences of equal length form a bucket from which batches are drawn. No padding is needed, and attention
never crosses document boundaries.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    range_parent_indices,
    rebatch_by_bytes,
)
from kinfold.llm.frames import map_batches, text
from kinfold.llm.tokens import BatchTokenizer
from kinfold.sources.workspace import materialize

# Bytes of text tokenized per batch. Larger batches contain a higher proportion of repeated words.
TOKENIZE_BATCH_BYTES = 16 * 2**20
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Build training sequences with :func:`split_into_pieces` and assign their ids with :func:`bucket_pieces`."""
    return bucket_pieces(
        split_into_pieces(documents, tokenizer_file, max_length, end_id)
    )


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of ``max_length``, then decreasing powers of two.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its
    ``token_ids`` as little-endian uint32 values. A null or empty text yields one piece containing only ``end_id``.
    Duplicate rows and rows with a null id are processed like any other. ``tokenizer_file`` is broadcast, so executors
    do not need a local copy.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), text())
    return map_batches(
        texts,
        partial(_tokenize_into_pieces, definition, max_length, end_id),
        PIECE_SCHEMA,
    )


def bucket_pieces(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``bucket`` (log2 of the piece length) and a contiguous, zero-based ``sequence_id``.

    Each bucket gets one id range, longest pieces first, so consecutive ids form a batch. The order within a bucket is
    randomized by ``seed`` and is independent of partitioning. No single task has to process a whole bucket.
    """
    hashed = materialize(
        pieces.withColumn("lot", F.xxhash64(*pieces.columns, F.lit(seed))), "pieces"
    )
    # The "lot" hash is uniform, so its leading bits split each bucket into even bands, several per shuffle partition.
    band_bits = (
        int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
        + 2
    )
    banded = hashed.withColumns(
        {
            "bucket": F.bit_count(F.col("length") - 1),
            "band": F.shiftright("lot", 64 - band_bits),
        }
    )
    # The unpartitioned window is safe: it sees one row per bucket and band, regardless of the number of pieces.
    first_id = F.sum("count").over(Window.orderBy(F.desc("bucket"), "band")) - F.col(
        "count"
    )
    band_offsets = (
        banded.groupBy("bucket", "band")
        .count()
        .select("bucket", "band", first_id.alias("first"))
    )
    rank = F.row_number().over(
        Window.partitionBy("bucket", "band").orderBy("lot", "doc_id", "start")
    )
    joined = banded.join(F.broadcast(band_offsets), ["bucket", "band"])
    return joined.select(
        *pieces.columns, "bucket", (F.col("first") + rank - 1).alias("sequence_id")
    )


def _tokenize_into_pieces(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in rebatch_by_bytes(batches, TOKENIZE_BATCH_BYTES):
        tokenizer = tokenizer or BatchTokenizer(definition.value)
        for row_slice, token_ids, offsets in tokenizer.encode(batch["text"]):
            ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
            yield _build_piece_batch(
                batch["doc_id"][row_slice],
                ids_with_eos,
                np.diff(offsets) + 1,
                max_length,
            )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_lengths = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_tokens[:, None] // piece_lengths
    piece_counts[:, 1:] %= 2
    doc_indices, length_indices = np.divmod(
        range_parent_indices(piece_counts.ravel()), len(piece_lengths)
    )
    piece_offsets = counts_to_offsets(piece_lengths[length_indices])
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": piece_offsets[:-1] - counts_to_offsets(doc_tokens)[doc_indices],
        "length": piece_lengths[length_indices],
        "doc_tokens": doc_tokens[doc_indices],
        "token_ids": to_binary_array(token_ids.astype("<u4"), 4 * piece_offsets),
    }
    return pa.record_batch(columns)
