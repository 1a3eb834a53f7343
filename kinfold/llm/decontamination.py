"""Find benchmark passages in documents by q-gram filtering (Rasmussen, Stoye and Myers, JCB 2006).

A passage of ``n`` characters that occurs with at most ``e`` edits shares at least ``n + 1 - q(e + 1)`` q-grams with the
document, all on ``e + 1`` adjacent diagonals. Counting shared q-grams in overlapping bands of diagonals therefore has
no false negatives and leaves very few candidate regions, which are then verified by banded alignment.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import (
    CodePointBuffer,
    to_list_array,
    counts_to_offsets,
    range_parent_indices,
    concat_ranges,
    to_struct_array,
    slice_by_weight,
)
from kinfold.llm.frames import (
    fingerprint,
    split_by_id_filter,
    text,
    text_udf,
    temp_column_name,
)
from kinfold.sources.workspace import materialize_with_cleanup, materialize, release

LEAKS = "array<struct<item_id: bigint, passages: bigint, edits: bigint, start: bigint, end: bigint>>"
# Approximate number of q-gram hits that a task processes per chunk.
CHUNK_HITS = 2**18
# Number of hash buckets used to prefilter bands by hit count. Collisions can only overestimate a count.
CELLS = 2**18


@dataclass(frozen=True)
class PassageConfig:
    """Settings for splitting benchmark items into passages and matching them against documents.

    A passage is a window of ``length`` characters that starts at a multiple of ``stride`` or ends where the item ends.
    A shorter item is a single passage if it has at least ``min_length`` characters. A match may have an edit distance
    of ``edit_percent`` of the passage length, capped so that one q-gram of ``q`` characters stays intact. With
    ``short_items``, items below ``min_length`` are searched instead, and must match exactly and on word boundaries.
    The benchmark is broadcast in shards of about ``shard_characters``, each requiring one pass over the documents.
    """

    length: int = 100
    stride: int = 20
    min_length: int = 40
    edit_percent: int = 8
    q: int = 9
    shard_characters: int = 2_000_000
    short_items: bool = False

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_length <= self.length
            and 0 < self.stride <= self.length
        ):
            raise ValueError(
                "q, min_length and length must not fall in this order, nor stride exceed length."
            )

    def edit_budget(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for passages of the given ``lengths``."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)


# The stride is within the budget of 4 edits, so a verbatim excerpt of 56 characters is found at any offset.
EXCERPTS = PassageConfig(length=60, stride=4)
SHORT_ITEMS = PassageConfig(short_items=True)
# Long passages also catch copies whose edits are too clustered for any excerpt to match, such as a replaced word.
ALL_PASSAGES = (PassageConfig(), EXCERPTS, SHORT_ITEMS)


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    passages: PassageConfig | Sequence[PassageConfig] = ALL_PASSAGES,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, an array with one entry per benchmark row that has a passage in ``text``.

    Texts are lowercased for comparison, with each run of non-alphanumeric characters collapsed to one space. An entry
    has the ``item_id``, the number of matching ``passages``, the minimum ``edits`` among them, and the code point range
    [``start``, ``end``) that they cover, accurate to within their edit distance. Each document row is searched
    independently. Benchmark rows are deduplicated, those without an id are reported with a null ``item_id``, and null
    texts match nothing.

    Multiple ``passages`` configs are evaluated in the same pass. The corpus is never materialized: only the matches
    are, for every shard but the last.
    """
    configs = [passages] if isinstance(passages, PassageConfig) else passages
    shard_characters = min(config.shard_characters for config in configs)
    items_df = materialize(
        benchmark_df.select(F.col("item_id").cast("bigint"), text()).distinct(), "items"
    )
    n_shards = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / shard_characters
    )

    def search_shard(shard: int) -> Column:
        shard_items = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        indexes = [_QGramIndex(shard_items, config) for config in configs]
        active_indexes = [index for index in indexes if len(index.items)] or indexes[:1]
        return text_udf(
            partial(
                _detect_leaks,
                documents_df.sparkSession.sparkContext.broadcast(active_indexes),
            ),
            LEAKS,
        )(text())

    result_df = documents_df.withColumn("leaks", F.array().cast(LEAKS))
    if n_shards > 1:
        result_df = _with_materialized_leaks(
            result_df, map(search_shard, range(n_shards - 1))
        )
    if n_shards:
        result_df = result_df.withColumn(
            "leaks", F.sort_array(F.concat("leaks", search_shard(n_shards - 1)))
        )
    release(items_df)
    return result_df.withColumn("contaminated", F.size("leaks") > 0)


def _with_materialized_leaks(
    documents_df: DataFrame, search_exprs: Iterable[Column]
) -> DataFrame:
    """Populate ``leaks`` from ``search_exprs``. Passes run sequentially, so no task holds two shards in memory."""
    # Include the id in the join key to avoid skew from large groups of duplicate texts.
    key_exprs = fingerprint(F.struct("doc_id", text()))
    key_cols = [temp_column_name(), temp_column_name()]
    leaks_col = temp_column_name()

    def materialize_shard_leaks(search_expr: Column) -> DataFrame:
        return materialize(
            documents_df.select(*key_exprs, search_expr.alias(leaks_col))
            .where(F.size(leaks_col) > 0)
            .distinct(),
            "leaks",
        )

    def merge_shard_leaks() -> DataFrame:
        shard_leaks_df = reduce(
            DataFrame.union, map(materialize_shard_leaks, search_exprs)
        ).toDF(*key_cols, leaks_col)
        return shard_leaks_df.groupBy(*key_cols).agg(
            F.flatten(F.collect_list(leaks_col)).alias(leaks_col)
        )

    findings_df = materialize_with_cleanup(merge_shard_leaks, "findings")
    candidates_df, unmatched_df = split_by_id_filter(
        documents_df.withColumns(dict(zip(key_cols, key_exprs))),
        findings_df.select(key_cols[0]),
        key_cols[0],
    )
    joined_df = candidates_df.join(findings_df, key_cols, "left").withColumn(
        "leaks", F.coalesce(leaks_col, "leaks")
    )
    return unmatched_df.unionByName(joined_df.drop(leaks_col)).drop(*key_cols)


class _QGramIndex:
    """The passages of one benchmark shard, with an inverted index from q-gram hash to positions."""

    def __init__(self, items: pa.Table, passages: PassageConfig):
        characters = CodePointBuffer(items["text"].combine_chunks(), np.strings.isalnum)
        item_starts = characters.offsets[:-1] + 1
        item_lengths = np.diff(characters.offsets) - 2
        is_indexed = item_lengths >= passages.min_length
        self.margin = int(passages.short_items)
        if passages.short_items:
            # Include the surrounding spaces so that an item cannot match inside a longer word.
            is_indexed = ~is_indexed & (item_lengths > 0)
            item_starts = item_starts - 1
            item_lengths = item_lengths + 2
            q = int(item_lengths[is_indexed].min(initial=passages.q))
            passages = replace(
                passages, length=passages.length + 2, edit_percent=0, q=q
            )
        self.passages = passages
        self.item_ids = items["item_id"].combine_chunks()
        self.points = characters.points
        self.band_step = int(passages.edit_budget(passages.length)) + 1

        passage_lengths = np.minimum(item_lengths, passages.length)
        self.needed = (
            passage_lengths
            + 1
            - passages.q * (passages.edit_budget(passage_lengths) + 1)
        )
        passage_counts = is_indexed * (
            1 - (passage_lengths - item_lengths) // passages.stride
        )
        self.items = range_parent_indices(passage_counts)
        self.lengths = passage_lengths[self.items]
        passage_offsets = np.minimum(
            passages.stride * concat_ranges(0, passage_counts),
            item_lengths[self.items] - self.lengths,
        )
        self.starts = item_starts[self.items] + passage_offsets

        gram_counts = is_indexed * (item_lengths - passages.q + 1)
        self.bits = int(np.clip(int(gram_counts.sum()).bit_length() + 4, 8, 23))
        positions = concat_ranges(item_starts, gram_counts)
        hashes = characters.gram_hashes(passages.q, self.bits)[positions]
        order = np.argsort(hashes, kind="stable")
        self.gram_positions = positions[order].astype(np.int32)
        self.gram_items = range_parent_indices(gram_counts)[order].astype(np.int32)
        self.postings = counts_to_offsets(
            np.bincount(hashes, minlength=2**self.bits)
        ).astype(np.int32)
        self.is_known = np.diff(self.postings) > 0


def _detect_leaks(shared: Broadcast, texts: pa.Array) -> pa.Array:
    indexes = shared.value
    characters = CodePointBuffer(texts, np.strings.isalnum)
    matches = pd.concat([_find_passage_matches(index, characters) for index in indexes])
    best_matches = matches.sort_values(["edits", "end"]).drop_duplicates(
        ["row", "source", "length"]
    )
    aggregations = {"passage": "count", "edits": "min", "start": "min", "end": "max"}
    rows, items, passage_counts, edits, start, end = (
        best_matches.groupby(["row", "item"])
        .agg(aggregations)
        .reset_index()
        .to_numpy()
        .T
    )
    text_bounds = characters.offsets[rows] + 1, characters.offsets[rows + 1] - 2
    start, last = (
        characters.origins(rows, np.clip(position, *text_bounds))
        for position in (start, end - 1)
    )
    item_ids = indexes[0].item_ids.take(items)
    leaks = to_struct_array(
        item_id=item_ids,
        passages=passage_counts,
        edits=edits,
        start=start,
        end=last + 1,
    )
    return to_list_array(leaks, np.bincount(rows, minlength=len(texts)))


def _find_passage_matches(
    index: _QGramIndex, characters: CodePointBuffer
) -> pd.DataFrame:
    """Return the passage matches in the texts. ``source`` and ``length`` identify a passage across a shard's indexes."""
    match_chunks = [
        _verify_banded_alignments(
            index, characters, *_find_candidate_regions(index, characters, *hits)
        )
        for hits in _find_qgram_hits(index, characters)
    ]
    row, passage, edits, end = np.hstack(match_chunks)
    length = index.lengths[passage]
    passage_columns = {
        "passage": passage,
        "item": index.items[passage],
        "source": index.starts[passage],
        "length": length,
    }
    span_columns = {"start": end - length + index.margin, "end": end - index.margin}
    return pd.DataFrame({"row": row, "edits": edits, **passage_columns, **span_columns})


def _find_qgram_hits(
    index: _QGramIndex, characters: CodePointBuffer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text positions and the postings that match their q-gram, in chunks that overlap by a full passage."""
    hashes = characters.gram_hashes(index.passages.q, index.bits)
    positions = np.flatnonzero(index.is_known[hashes])
    posting_starts = index.postings[hashes[positions]]
    posting_counts = index.postings[hashes[positions] + 1] - posting_starts
    for chunk in slice_by_weight(posting_counts, CHUNK_HITS):
        overlap_end = (
            positions[chunk].max(initial=0) + index.passages.length + index.band_step
        )
        chunk = slice(chunk.start, np.searchsorted(positions, overlap_end))
        yield np.repeat(positions[chunk], posting_counts[chunk]), concat_ranges(
            posting_starts[chunk], posting_counts[chunk]
        )


def _find_candidate_regions(
    index: _QGramIndex,
    characters: CodePointBuffer,
    positions: np.ndarray,
    postings: np.ndarray,
) -> list[np.ndarray]:
    """Return the row, passage and band of each region with enough hits. Band ``b`` is diagonal bins ``b`` and ``b + 1``."""
    items = index.gram_items[postings]
    source_positions = index.gram_positions[postings]
    diagonal_bins = (positions - source_positions) // index.band_step
    buckets = (diagonal_bins + 40_503 * items.astype(np.int64)) & (CELLS - 1)
    hit_counts = np.bincount(buckets, minlength=CELLS).astype(np.int32)
    is_dense = (
        hit_counts + np.maximum(np.roll(hit_counts, 1), np.roll(hit_counts, -1))
    )[buckets] >= index.needed[items]
    positions, source_positions, diagonal_bins = (
        positions[is_dense],
        source_positions[is_dense],
        diagonal_bins[is_dense],
    )

    first_passages = np.searchsorted(
        index.starts + index.lengths, source_positions + index.passages.q
    )
    passage_counts = (
        np.searchsorted(index.starts, source_positions, side="right") - first_passages
    )
    rows = np.repeat(
        np.searchsorted(characters.offsets, positions, side="right") - 1, passage_counts
    )
    group_keys = {
        "row": np.tile(rows, 2),
        "passage": np.tile(concat_ranges(first_passages, passage_counts), 2),
    }
    group_keys["band"] = np.concatenate(
        [np.repeat(diagonal_bins - shift, passage_counts) for shift in (0, 1)]
    )
    band_counts = (
        pa.table(group_keys)
        .group_by(list(group_keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    meets_bound = (
        band_counts["count_all"].to_numpy()
        >= index.needed[index.items[band_counts["passage"].to_numpy()]]
    )
    return [band_counts[key].to_numpy()[meets_bound] for key in group_keys]


def _verify_banded_alignments(
    index: _QGramIndex,
    characters: CodePointBuffer,
    rows: np.ndarray,
    passages: np.ndarray,
    bands: np.ndarray,
) -> np.ndarray:
    """Return the row, passage, edit distance and end of each region whose best banded alignment is within budget."""
    starts = index.starts[passages]
    lengths = index.lengths[passages]
    diagonals = np.arange(2 * index.band_step)
    diagonal_starts = (starts + bands * index.band_step)[:, None] + diagonals
    min_position = characters.offsets[rows, None] + 1 - index.margin
    max_position = characters.offsets[rows + 1, None] - 2 + index.margin
    costs = np.zeros_like(diagonal_starts)
    for offset in range(lengths.max(initial=0)):
        positions = diagonal_starts + offset
        is_mismatch = (
            characters.points.take(positions, mode="clip")
            != index.points.take(starts + offset, mode="clip")[:, None]
        )
        next_costs = costs + (
            is_mismatch | (positions < min_position) | (positions > max_position)
        )
        np.minimum(next_costs[:, :-1], costs[:, 1:] + 1, out=next_costs[:, :-1])
        next_costs = np.minimum.accumulate(next_costs - diagonals, axis=1) + diagonals
        costs = np.where(offset < lengths[:, None], next_costs, costs)
    alignments = np.array(
        [
            rows,
            passages,
            costs.min(axis=1),
            diagonal_starts[:, 0] + costs.argmin(axis=1) + lengths,
        ]
    )
    return alignments[:, alignments[2] <= index.passages.edit_budget(lengths)]
