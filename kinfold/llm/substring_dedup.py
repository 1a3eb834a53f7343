"""Exact substring deduplication of word windows by super-k-mer partitioning (Li et al., VLDB 2013).

A window's *minimiser* is the smallest hash among its word n-grams. Identical windows share a minimiser, as do most
adjacent windows. A run of windows with the same minimiser, a *super-k-mer*, is therefore shuffled to that minimiser's
bucket as a single string. This shuffles about 3x the input text, compared with 20x for individual 20-word windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    WordBuffer,
    to_binary_array,
    mixed,
    counts_to_offsets,
    range_parent_indices,
    concat_ranges,
    find_run_starts,
    rebatch_by_bytes,
    to_struct_array,
)
from kinfold.llm.frames import (
    text,
    text_udf,
    temp_column_name,
    variant,
    with_struct_fields,
    with_findings,
)
from kinfold.sources.workspace import materialize

# Bytes of text that a task packs per batch.
PACK_BATCH_BYTES = 8 * 2**20
# Maximum number of hot minimisers to split across buckets. Any other holds at most a millionth of the words.
MAX_HOT_MINIMISERS = 1_000_000
SPAN_SCHEMA = "doc_id bigint, variant int, start int, stop int"


@dataclass(frozen=True)
class WindowConfig:
    """Window length (``words``), minimiser length (``minimiser_words``) and target bucket size (``bucket_words``).

    Only ``words`` affects the result; the other settings control partitioning.
    """

    words: int = 20
    minimiser_words: int = 4
    bucket_words: int = 1_500_000

    def __post_init__(self):
        if not 0 < self.minimiser_words <= self.words:
            raise ValueError(
                "A minimiser needs at least one word and must fit in a window."
            )


def remove_repeated_windows(
    documents: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove all words covered by a duplicate window from ``text``, and add ``n_words`` and ``n_removed``.

    The first occurrence of a window, ordered by ``doc_id`` and then by position, is kept. The remaining words are
    joined with single spaces. Duplicate rows are not deduplicated against each other, and different texts with the
    same id are ordered by their hash. Rows with a null id are excluded from matching.
    """
    spans_col = temp_column_name()
    repeated_spans = materialize(find_repeated_spans(documents, windows), "repeats")
    with_spans = with_findings(
        documents, repeated_spans, F.struct("start", "stop"), spans_col
    )
    remove_spans_udf = text_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    return with_struct_fields(with_spans, remove_spans_udf(text(), spans_col)).drop(
        spans_col
    )


def find_repeated_spans(
    documents: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Return possibly overlapping word ranges ``[start, stop)`` that together cover all duplicate windows."""
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), variant(), text()
    )
    total_words, hot = _find_hot_minimisers(texts, windows)
    spark = texts.sparkSession
    buckets = total_words // windows.bucket_words + 1
    pack_blocks = partial(
        _pack_shuffle_blocks, windows, buckets, spark.sparkContext.broadcast(hot)
    )
    blocks = texts.mapInArrow(pack_blocks, "bucket int, spans binary, strings binary")
    # Buckets are equally sized, so round-robin assignment balances partitions better than hash partitioning.
    blocks = blocks.repartitionById(
        min(buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))), "bucket"
    )

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_bucket(windows, batches)

    return blocks.groupBy("bucket").applyInArrow(search_bucket, SPAN_SCHEMA)


def _find_hot_minimisers(
    texts: DataFrame, windows: WindowConfig
) -> tuple[int, np.ndarray]:
    """Return the total word count of all super-k-mers and the minimisers frequent enough to skew a bucket."""
    weights = texts.select("text").mapInArrow(
        partial(_compute_minimiser_weights, windows), "minimiser bigint, words bigint"
    )
    word_counts = weights.groupBy("minimiser").agg(F.sum("words").alias("words"))
    is_total = F.col("minimiser").isNull()
    heavy_hitters = word_counts.where(
        is_total | (F.col("words") >= windows.bucket_words / 8)
    )
    top = (
        heavy_hitters.orderBy(F.desc("words"), "minimiser")
        .limit(MAX_HOT_MINIMISERS + 1)
        .toArrow()
    )
    return pc.max(top["words"]).as_py() or 0, np.sort(
        top["minimiser"].drop_null().to_numpy().astype(np.uint64)
    )


def _compute_minimiser_weights(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch word counts for frequent minimisers, plus the batch total under a null key."""
    for batch in rebatch_by_bytes(batches, PACK_BATCH_BYTES):
        _, starts, stops, keys = _extract_super_kmers(
            WordBuffer(batch["text"]), windows, np.empty(0, dtype=np.uint64)
        )
        minimisers, inverse = np.unique(keys.view(np.int64), return_inverse=True)
        weights = np.bincount(inverse, stops - starts).astype(np.int64)
        is_frequent = weights > 4 * windows.words
        output_keys = pa.array([None, *minimisers[is_frequent].tolist()], pa.int64())
        yield pa.record_batch(
            {
                "minimiser": output_keys,
                "words": np.append(weights.sum(), weights[is_frequent]),
            }
        )


def _extract_super_kmers(
    words: WordBuffer, windows: WindowConfig, hot: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, start, stop and partition key of each super-k-mer.

    Windows with a hot minimiser are keyed by their own hash to avoid skew.
    """
    window_counts = np.maximum(words.counts - windows.words + 1, 0)
    rows = range_parent_indices(window_counts)
    starts = concat_ranges(words.firsts[:-1], window_counts)
    ngram_starts = np.arange(len(words) - windows.minimiser_words + 1)
    keys = words.hashes(ngram_starts, ngram_starts + windows.minimiser_words)
    covered_words = windows.minimiser_words
    while step := min(
        covered_words - windows.minimiser_words + 1, windows.words - covered_words
    ):
        keys = np.minimum(keys[:-step], keys[step:])
        covered_words = covered_words + step
    keys = keys[starts]
    if len(hot):
        is_hot = hot.take(np.searchsorted(hot, keys), mode="clip") == keys
        keys[is_hot] = words.hashes(starts[is_hot], starts[is_hot] + windows.words)
    run_starts = find_run_starts(rows, keys)
    lengths = np.diff(run_starts, append=len(starts)) + windows.words - 1
    return (
        rows[run_starts],
        starts[run_starts],
        starts[run_starts] + lengths,
        keys[run_starts],
    )


def _pack_shuffle_blocks(
    windows: WindowConfig,
    buckets: int,
    hot: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch and bucket with the compressed source spans and strings of its super-k-mers.

    Super-k-mers that repeat within a batch are deduplicated map-side: they are sent without their string to an
    arbitrary bucket. Even a passage shared by a third of all documents thus reaches its own bucket once per batch.
    """
    compressor = zstandard.ZstdCompressor()
    for batch in rebatch_by_bytes(batches, PACK_BATCH_BYTES):
        words = WordBuffer(batch["text"])
        rows, starts, stops, keys = _extract_super_kmers(words, windows, hot.value)
        locations = [
            batch["doc_id"].to_numpy()[rows],
            batch["variant"].to_numpy()[rows],
            starts - words.firsts[rows],
        ]
        spans = np.array([*locations, stops - starts])
        is_duplicate = _is_duplicate(words, starts, stops, _rank_spans(spans))
        bucket_ids = (
            mixed(keys + is_duplicate * spans[0].view(np.uint64)) % buckets
        ).astype(np.int32)
        order = np.argsort(bucket_ids, kind="stable")
        strings = words.strings(
            starts[order], np.where(is_duplicate, starts, stops)[order]
        )
        bucket_starts = find_run_starts(bucket_ids[order])
        bucket_slices = [
            slice(*bounds) for bounds in pairwise([*bucket_starts, len(order)])
        ]
        columns = {
            "spans": [
                np.diff(spans[:, order[bucket_slice]], prepend=0).tobytes()
                for bucket_slice in bucket_slices
            ],
            "strings": (
                b"\n".join(strings[bucket_slice]) for bucket_slice in bucket_slices
            ),
        }
        packed = {
            name: pa.array(map(compressor.compress, column), pa.binary())
            for name, column in columns.items()
        }
        yield pa.record_batch({"bucket": bucket_ids[order[bucket_starts]], **packed})


def _search_bucket(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans. Oversized buckets are processed incrementally to limit memory use."""
    decompress = zstandard.ZstdDecompressor().decompress
    spans, strings, pending_words = [], [], 0
    for batch in batches:
        for packed_spans, packed_strings in zip(
            batch["spans"].to_pylist(), batch["strings"].to_pylist()
        ):
            spans.append(
                np.frombuffer(decompress(packed_spans), np.int64)
                .reshape(4, -1)
                .cumsum(axis=1)
            )
            strings += decompress(packed_strings).split(b"\n")
            pending_words += spans[-1][3].sum()
            if pending_words > 1.5 * windows.bucket_words:
                repeated_spans, keep_mask = _deduplicate_super_kmers(
                    windows, np.hstack(spans), strings
                )
                yield repeated_spans
                spans = [np.hstack(spans)[:, keep_mask]]
                strings = list(compress(strings, keep_mask))
                pending_words = 0
    if pending_words:
        yield _deduplicate_super_kmers(windows, np.hstack(spans), strings)[0]


def _deduplicate_super_kmers(
    windows: WindowConfig, spans: np.ndarray, strings: list[bytes]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the duplicate spans and a mask of the super-k-mers that contain the first occurrence of a window."""
    doc_ids, variants, positions, lengths = spans
    words = WordBuffer(pa.array(strings, pa.binary()))
    window_counts = np.maximum(words.counts - windows.words + 1, 0)
    kmer_ids = range_parent_indices(window_counts)
    offsets = concat_ranges(0, window_counts)
    starts = words.firsts[kmer_ids] + offsets
    duplicates = np.flatnonzero(
        _is_duplicate(
            words,
            starts,
            starts + windows.words,
            _rank_spans(spans)[kmer_ids] + offsets,
        )
    )

    run_starts = find_run_starts(
        kmer_ids[duplicates], duplicates - np.arange(len(duplicates))
    )
    known_duplicates = np.flatnonzero(window_counts == 0)
    source_kmers = np.concatenate([kmer_ids[duplicates[run_starts]], known_duplicates])
    span_starts = positions[source_kmers] + np.pad(
        offsets[duplicates[run_starts]], (0, len(known_duplicates))
    )
    span_stops = span_starts + np.concatenate(
        [
            np.diff(run_starts, append=len(duplicates)) + windows.words - 1,
            lengths[known_duplicates],
        ]
    )
    int32_columns = [
        column.astype(np.int32)
        for column in (variants[source_kmers], span_starts, span_stops)
    ]
    repeated_spans = pa.record_batch(
        [doc_ids[source_kmers], *int32_columns], ["doc_id", "variant", "start", "stop"]
    )
    return (
        repeated_spans,
        np.bincount(kmer_ids[duplicates], minlength=len(window_counts)) < window_counts,
    )


def _rank_spans(spans: np.ndarray) -> np.ndarray:
    """Return an integer sort key that orders spans by document and then by position."""
    doc_ids, variants, positions, _ = spans
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]
    return (
        np.unique((doc_ranks << 32) + variants, return_inverse=True)[1] << 32
    ) + positions


def _is_duplicate(
    words: WordBuffer, starts: np.ndarray, stops: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Flag word ranges that equal a lower-ranked range. Candidates are found by hash, then compared byte for byte."""
    hashes = words.hashes(starts, stops)
    order = np.argsort(hashes)
    group_sizes = np.diff(find_run_starts(hashes[order]), append=len(order))
    candidates = order[np.repeat(group_sizes > 1, group_sizes)]
    encoded = pa.array(
        words.strings(starts[candidates], stops[candidates]), pa.large_binary()
    ).dictionary_encode()
    min_ranks = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, encoded.indices.to_numpy(), ranks[candidates])
    is_duplicate = np.zeros(len(starts), dtype=bool)
    is_duplicate[candidates] = ranks[candidates] > min_ranks[encoded.indices.to_numpy()]
    return is_duplicate


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordBuffer(texts)
    text_starts = words.firsts[
        range_parent_indices(pc.list_value_length(spans).to_numpy())
    ]
    flat_spans = spans.flatten()
    start_counts, stop_counts = (
        np.bincount(text_starts + flat_spans.field(bound), minlength=len(words) + 1)
        for bound in ("start", "stop")
    )
    keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
    word_bytes = np.diff(words.bounds)
    deduped = to_binary_array(
        words.data[np.repeat(keep_mask, word_bytes)],
        counts_to_offsets(word_bytes * keep_mask)[words.firsts],
    )
    n_removed = np.diff(counts_to_offsets(~keep_mask)[words.firsts])
    return to_struct_array(
        text=pc.ascii_rtrim(deduped.view(pa.string()), " "),
        n_words=words.counts,
        n_removed=n_removed,
    )
