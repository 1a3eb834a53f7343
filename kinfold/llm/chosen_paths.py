"""Task-local steps of the Chosen Path similarity join: sketching, node expansion and pair comparison."""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinfold.llm.arrays import (
    WordBuffer,
    mixed,
    counts_to_offsets,
    pack_binary_rows,
    concat_ranges,
    find_run_starts,
    to_struct_array,
    unpack_binary_rows,
    slice_by_weight,
)
from kinfold.operators.components import union_roots

SKETCH_TOKENS = 128
# Size of the parity bitmap in 64-bit words. Each shingle flips one bit, so the Hamming distance between two bitmaps
# is a lower bound on the symmetric difference of their shingle sets.
PARITY_WORDS = 32
# Tokens and parity words are packed as binary, since Spark would encode and buffer each array element separately.
SKETCH_SCHEMA = "size bigint, high bigint, low bigint, tokens binary, parity binary"
# Expected number of child nodes shared by two documents at the threshold that share the parent. It must exceed 1 for
# shared paths to survive.
GROWTH_FACTOR = 1.125
# The number of trees is chosen assuming that nodes are small by this depth.
PLANNED_DEPTH = 7
# From OVERSIZED_NODE_DEPTH on, only oversized nodes are expanded. No node is deeper than MAX_DEPTH.
OVERSIZED_NODE_DEPTH = 3
MAX_DEPTH = 41
# Maximum number of tree levels per task, and number of pairs compared per chunk.
LEVELS_PER_TASK = 12
PAIRS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of their shingle sets.

    Shingles have ``shingle_words`` words, and the similarity threshold is ``percent``. A pair exactly at the threshold
    is found with probability ``recall``, regardless of the depth to which its nodes stay oversized; more similar pairs
    are found almost certainly. A node is small if at most ``node_limit`` members are outside its largest component.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.995
    node_limit: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (25 <= self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 25 to 100, and recall between 0 and 1."
            )

    def children(self, depth: np.ndarray | int) -> np.ndarray:
        """Return the branching factor at ``depth``: the expected number of token positions that a node samples."""
        return self._children(depth, self.surplus)

    @cached_property
    def min_tokens(self) -> int:
        """Minimum number of matching tokens for a pair to be verified. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement()), (1 - self.recall) / 10)
        )

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees that achieves ``recall`` at ``PLANNED_DEPTH`` with zero ``surplus``."""
        return next(
            n_trees
            for n_trees in count(1)
            if self._recall(n_trees, PLANNED_DEPTH, 0) >= self.recall
        )

    @cached_property
    def surplus(self) -> float:
        """Extra branching for oversized nodes that maintains ``recall`` down to ``MAX_DEPTH``.

        Their branching factor is multiplied by ``1 + surplus / depth``. Each level separates some pairs, but surviving
        pairs share more and more paths, so the extra branching can decay and the work grows only polynomially in depth.
        """
        return next(
            step / 16
            for step in count()
            if self._recall(self.trees, MAX_DEPTH, step / 16) >= self.recall
        )

    @property
    def roots(self) -> list[int]:
        """Root node hash of each tree. Even spacing makes their mean child count match the branching factor."""
        return [
            (2 * tree + 1) * 2**63 // self.trees - 2**63 + self.seed
            for tree in range(self.trees)
        ]

    def recall_with(self, n_trees: int, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a node at ``depth`` and reaches ``min_tokens``."""
        return self._recall(n_trees, depth, self.surplus)

    def _children(self, depth: np.ndarray | int, surplus: float) -> np.ndarray:
        return (
            GROWTH_FACTOR
            * 100
            / self.percent
            * (1 + surplus * (depth >= OVERSIZED_NODE_DEPTH) / np.maximum(depth, 1))
        )

    def _recall(self, n_trees: int, depth: int, surplus: float) -> float:
        match_rates = np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        p_miss = 0.0
        for level in reversed(range(depth)):
            min_children, p_extra_child = divmod(self._children(level, surplus), 1)
            p_child_miss = 1 - match_rates * (1 - p_miss)
            p_miss = p_child_miss**min_children * (
                1 - p_extra_child * (1 - p_child_miss)
            )
        return float(
            (self._agreement() * (1 - p_miss**n_trees))[self.min_tokens :].sum()
        )

    def _agreement(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p_match = self.percent / 100
        return np.array(
            [
                math.comb(SKETCH_TOKENS, k)
                * p_match**k
                * (1 - p_match) ** (SKETCH_TOKENS - k)
                for k in range(SKETCH_TOKENS + 1)
            ]
        )


class Sketches(NamedTuple):
    """Shingle counts, MinHash tokens and parity bitmaps for a batch of documents with at least one word each."""

    size: np.ndarray
    tokens: np.ndarray
    parity: np.ndarray

    @classmethod
    def of(cls, size: pa.Array, tokens: pa.Array, parity: pa.Array) -> "Sketches":
        """Build sketches from the ``size``, ``tokens`` and ``parity`` Arrow columns."""
        return cls(
            size.to_numpy(),
            to_token_matrix(tokens),
            unpack_binary_rows(parity, np.int64, PARITY_WORDS),
        )

    def plausible(self, similarity: SimilarityConfig, pairs: np.ndarray) -> np.ndarray:
        """Filter ``pairs``, shaped (2, pairs), to candidates. The size and parity filters never drop a true match."""

        def filter_by_distance(
            pairs: np.ndarray, min_distances: np.ndarray
        ) -> np.ndarray:
            budget = (100 - similarity.percent) * self.size[pairs].sum(axis=0)
            return pairs[:, (100 + similarity.percent) * min_distances <= budget]

        pairs = filter_by_distance(pairs, np.ptp(self.size[pairs], axis=0))
        differing_bits = np.bitwise_count(
            np.bitwise_xor(*self.parity[pairs]).view(np.uint64)
        )
        pairs = filter_by_distance(pairs, differing_bits.sum(axis=1, dtype=np.int64))
        return pairs[
            :, np.equal(*self.tokens[pairs]).sum(axis=1) >= similarity.min_tokens
        ]


def to_token_matrix(tokens: pa.Array) -> np.ndarray:
    """Unpack the ``tokens`` column into a matrix shaped (documents, positions)."""
    return unpack_binary_rows(tokens, np.int16, SKETCH_TOKENS)


def compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return a ``SKETCH_SCHEMA`` struct per text. ``high`` and ``low`` are a 128-bit hash of its full word sequence."""
    words, starts, stops, offsets = _extract_shingles(texts, similarity.shingle_words)
    hashes = words.hashes(starts, stops)
    sizes = np.zeros(len(texts), np.int64)
    parity = np.zeros((len(texts), PARITY_WORDS), np.int64)
    for row, (start, stop) in enumerate(pairwise(offsets)):
        sorted_hashes = np.sort(hashes[start:stop].view(np.int64))
        flip_counts = np.bincount(
            sorted_hashes[find_run_starts(sorted_hashes)] % (64 * PARITY_WORDS),
            minlength=64 * PARITY_WORDS,
        )
        sizes[row], parity[row] = flip_counts.sum(), np.packbits(flip_counts & 1).view(
            np.int64
        )
    digests = b"".join(
        hashlib.sha256(full_text).digest()
        for full_text in words.strings(words.firsts[:-1], words.firsts[1:])
    )
    high, low, *_ = np.frombuffer(digests, np.int64).reshape(-1, 4).T

    hashes32 = hashes.astype(np.uint32)
    doc_starts = offsets[:-1][sizes > 0]
    permutations = (
        np.random.default_rng(similarity.seed).integers(
            2**32, size=SKETCH_TOKENS, dtype=np.uint32
        )
        | 1
    )
    tokens = np.array(
        [np.minimum.reduceat(hashes32 * factor, doc_starts) for factor in permutations]
    ).astype(np.int16)
    return to_struct_array(
        size=sizes,
        high=high,
        low=low,
        tokens=pack_binary_rows(tokens.T, SKETCH_TOKENS * (sizes > 0)),
        parity=pack_binary_rows(parity, np.full(len(texts), PARITY_WORDS)),
    )


def expand_nodes(
    similarity: SimilarityConfig,
    tokens: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    depths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Assign ``rows`` to the children of their ``nodes``. A node's hash and depth determine the positions it samples."""
    child_counts = (nodes / 2**64 + 0.5 + similarity.children(depths)).astype(np.int64)
    rows = np.repeat(rows, child_counts)
    branch_hashes = mixed(
        (np.repeat(nodes, child_counts) + concat_ranges(1, child_counts)).view(
            np.uint64
        )
    )
    return rows, mixed(
        branch_hashes + tokens[rows, branch_hashes % SKETCH_TOKENS].astype(np.uint64)
    ).view(np.int64)


def find_candidate_pairs(
    similarity: SimilarityConfig,
    sketches: Sketches,
    nodes: np.ndarray,
    depths: np.ndarray,
    labels: np.ndarray,
) -> Iterator[np.ndarray]:
    """Expand ``nodes`` from ``depths`` while that saves comparisons, and yield candidates with different ``labels``."""
    rows = np.arange(len(nodes))
    for level in range(LEVELS_PER_TASK):
        order = np.lexsort((labels[rows], nodes))
        component_sizes = np.diff(
            find_run_starts(nodes[order], labels[rows[order]]), append=len(rows)
        )
        # Sort each node's largest component last. Comparing each member with the preceding components covers all pairs.
        order = order[
            np.lexsort((np.repeat(component_sizes, component_sizes), nodes[order]))
        ]
        rows, nodes = rows[order], nodes[order]
        node_starts = _run_start_per_row(nodes)
        n_preceding = _run_start_per_row(nodes, labels[rows]) - node_starts
        n_outside_largest = n_preceding[
            np.searchsorted(node_starts, node_starts, side="right") - 1
        ]
        # Skip expansion if the children would hold as many pairs as the node, estimated from one token per member.
        positions = np.arange(len(rows)) % SKETCH_TOKENS
        is_token_match = (
            sketches.tokens[rows, positions]
            == sketches.tokens[rows[node_starts + n_preceding // 2], positions]
        )
        pairs_saved = np.bincount(
            node_starts,
            n_preceding
            * (1 - is_token_match * similarity.children(depths[rows] + level)),
        )[node_starts]
        is_leaf = (
            (n_outside_largest <= similarity.node_limit)
            | (pairs_saved <= 0)
            | (level == LEVELS_PER_TASK - 1)
        )
        for chunk in slice_by_weight(n_preceding * is_leaf, PAIRS_PER_CHUNK):
            pair_counts = n_preceding[chunk] * is_leaf[chunk]
            pairs = np.array(
                [
                    np.repeat(rows[chunk], pair_counts),
                    rows[concat_ranges(node_starts[chunk], pair_counts)],
                ]
            )
            yield sketches.plausible(similarity, pairs)
        rows, nodes = rows[~is_leaf], nodes[~is_leaf]
        rows, nodes = expand_nodes(
            similarity, sketches.tokens, rows, nodes, depths[rows] + level
        )


def sparsify_pairs(
    pair_chunks: Iterator[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Concatenate ``pair_chunks`` and return the pairs, with a flag for whether they were sparsified.

    If there are more pairs than rows in ``labels``, they are reduced to a spanning forest that connects the same labels.
    """
    pairs = np.empty((2, 0), np.int64)
    for chunk in pair_chunks:
        pairs = np.hstack([pairs, chunk])
        if pairs.shape[1] > len(labels):
            return (
                np.hstack(
                    list(_filter_spanning_pairs(chain([pairs], pair_chunks), labels))
                ),
                True,
            )
    return pairs, False


def are_similar(similarity: SimilarityConfig, *sides: pa.Array) -> pa.Array:
    """Check, row by row, whether two text columns meet the Jaccard threshold on their full shingle sets."""
    shingle_sets = []
    for texts in sides:
        words, starts, stops, offsets = _extract_shingles(
            texts, similarity.shingle_words
        )
        shingles = words.strings(starts, stops)
        shingle_sets.append(
            [set(shingles[start:stop]) for start, stop in pairwise(offsets)]
        )
    n_common, n_total = (
        np.array([(len(a & b), len(a) + len(b)) for a, b in zip(*shingle_sets)])
        .reshape(-1, 2)
        .T
    )
    return pa.array(
        (n_common > 0) & (100 * n_common >= similarity.percent * (n_total - n_common))
    )


def _filter_spanning_pairs(
    pair_chunks: Iterable[np.ndarray], labels: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield only the pairs that connect ``labels`` not already connected by earlier pairs."""
    _, first_indices, inverse = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_indices[inverse]
    for pairs in pair_chunks:
        while (pairs := pairs[:, np.not_equal(*roots[pairs])]).size:
            lower, higher = np.sort(roots[pairs], axis=0)
            # Each root is merged only with its lowest neighbour, so these pairs cannot form a cycle.
            order = np.lexsort((lower, higher))
            spanning_pairs = pairs[:, order[find_run_starts(higher[order])]]
            union_roots(roots, spanning_pairs)
            yield spanning_pairs


def _run_start_per_row(*columns: np.ndarray) -> np.ndarray:
    starts = find_run_starts(*columns)
    return np.repeat(starts, np.diff(starts, append=len(columns[0])))


def _extract_shingles(
    texts: pa.Array, width: int
) -> tuple[WordBuffer, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words of ``texts``, each shingle's start and stop word indices, and each text's shingle offset."""
    words = WordBuffer(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, width)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.firsts[:-1], counts)
    return words, starts, starts + np.repeat(widths, counts), counts_to_offsets(counts)
