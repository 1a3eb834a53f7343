"""Find near-duplicate vectors with a subspace pigeonhole join, which has no false negatives.

Unit vectors with cosine similarity ``c`` have a squared distance of ``2 - 2c``. If their coordinates are split into
blocks, at least one block must be within its proportional share of that distance. Each block is therefore range-joined
separately, using a grid whose cell width is the block's search radius, and candidates are verified on the full vectors.
A random rotation is applied first to spread the distance evenly across blocks.

Each pair is assigned to the first block in which it is within the radius, so it is counted once without being
materialized: tasks emit only link counts and a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import to_list_array, mixed, to_struct_array
from kinfold.llm.frames import fingerprint, replicate_to_tiles
from kinfold.operators.components import union_roots, connected_components_by_min_node
from kinfold.operators.lookup import lookup
from kinfold.sources.workspace import materialize_with_cleanup, materialize

# Rotated unit vectors are scaled by this factor and rounded. Their dot products are then exact in single precision,
# so all tasks agree on the blocks in which a pair is within the search radius.
QUANTIZATION_SCALE = 2_000
# Number of vectors that a task compares at a time with the candidates in their search radius.
ROWS_PER_STRIP = 32


@dataclass(frozen=True)
class CosineJoin:
    """Settings for linking vectors with a cosine similarity of at least ``threshold``. The others only affect cost.

    Each block has ``block_width`` coordinates. A task compares at most about ``tile_rows`` by ``tile_rows`` vectors,
    and needs roughly 50 bytes of memory per vector coordinate.
    """

    threshold: float = 0.9
    block_width: int = 8
    tile_rows: int = 32_768
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.block_width > 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and a block needs two coordinates."
            )

    def reach(self, n_blocks: int) -> int:
        """Return the per-block search radius for quantized vectors of ``n_blocks`` blocks, allowing for rounding error."""
        return (
            math.ceil(
                QUANTIZATION_SCALE * math.sqrt((2 - 2 * self.threshold) / n_blocks)
                + math.sqrt(self.block_width)
            )
            + 1
        )

    def blocks_of(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize ``vectors`` into an array shaped (blocks, vectors, coordinates)."""
        n_vectors, n_dims = vectors.shape
        padded_dims = n_dims + -n_dims % self.block_width
        rotation = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(padded_dims, n_dims))
        )[0].T
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        # Sums of integer values are exact, so a vector's result does not depend on its batch.
        rotated = (
            np.rint(unit_vectors * 2**24)
            @ np.rint(rotation * 2**24)
            * (QUANTIZATION_SCALE / 2**48)
        )
        return (
            np.rint(rotated)
            .astype(np.float32)
            .reshape(n_vectors, -1, self.block_width)
            .swapaxes(0, 1)
        )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, config: CosineJoin = CosineJoin()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` (its component's smallest id) and ``kept``.

    Cosine similarity is computed in double precision. An ``embedding`` that is null, empty or all zeros, or contains a
    null or non-finite value, is invalid and has no links. Vectors of different dimensions are never linked. Rows with a
    null id are dropped. If several rows share an id, the lexicographically smallest valid vector is used.
    """
    valid_vector = F.when(_is_valid_vector(F.col("embedding")), F.col("embedding"))
    grouped_by_id = embeddings_df.where(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return materialize_with_cleanup(
        lambda: _find_duplicate_groups(
            grouped_by_id.agg(F.min(valid_vector).alias("vector")), config
        ),
        "near_duplicates",
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _find_duplicate_groups(vectors_df: DataFrame, config: CosineJoin) -> DataFrame:
    vectors_df = materialize(
        vectors_df.select("*", *fingerprint(F.col("vector"))), "vectors"
    )
    grouped_by_hash = vectors_df.where(F.col("vector").isNotNull()).groupBy(
        "high", "low"
    )
    aggregations = (
        F.min("vec_id").alias("original"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct_df = materialize(grouped_by_hash.agg(*aggregations), "originals")

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(config, tile)

    grouped_by_tile = _assign_tiles(distinct_df.drop("high", "low"), config).groupBy(
        "cell", "row", "column"
    )
    matches_df = materialize(
        grouped_by_tile.applyInArrow(
            search, "original bigint, links bigint, root bigint"
        ),
        "found",
    )
    link_counts_df = matches_df.groupBy("original").agg(F.sum("links").alias("links"))
    components_df = connected_components_by_min_node(
        matches_df.select("original", "root")
    ).toDF("original", "component")
    results_df = (
        distinct_df.drop("vector")
        .join(link_counts_df, "original", "left")
        .join(components_df, "original", "left")
    )

    component_id = F.coalesce("component", "original", "vec_id")
    return lookup(
        vectors_df,
        materialize(results_df, "results"),
        ["high", "low"],
        "copies",
        spread_by="vec_id",
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _assign_tiles(vectors_df: DataFrame, config: CosineJoin) -> DataFrame:
    """Replicate each vector to its home and neighbouring grid cells, and split oversized cells into bounded tiles.

    A tile compares one ``row`` of the cell's home vectors with one ``column`` of all its vectors, including replicas.
    """
    # Each axis splits the vectors into about three populated cells. Cells smaller than a tile would only add replication.
    n_axes = int(
        np.clip(
            round(math.log(vectors_df.count() / config.tile_rows + 1, 3)),
            1,
            config.block_width - 1,
        )
    )

    @F.arrow_udf("array<struct<cell bigint, block int, is_home boolean>>")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return _assign_grid_cells(config, n_axes, batch)

    assigned_df = materialize(
        vectors_df.withColumn("places", assign_cells("vector")), "places"
    )
    members_df = assigned_df.select("original", "copies", "vector", F.inline("places"))

    n_rows, n_columns = (
        F.ceil(count / config.tile_rows)
        for count in (F.count_if("is_home"), F.count("*"))
    )
    cells_df = materialize(
        members_df.groupBy("cell").agg(
            n_rows.alias("rows"), n_columns.alias("columns")
        ),
        "cells",
    )
    active_members_df = members_df.join(cells_df.where(F.col("rows") > 0), "cell")
    return replicate_to_tiles(
        active_members_df, "original", F.col("is_home"), F.col("rows"), F.col("columns")
    ).drop("rows", "columns")


def _assign_grid_cells(config: CosineJoin, n_axes: int, vectors: pa.Array) -> pa.Array:
    """Return, per vector and block, the home cell and the neighbouring cells within the search radius.

    Only neighbours that sort after the home cell are included, so each pair of adjacent cells is compared once.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    cell_offsets = [
        np.array(offset)
        for offset in product((-1, 0, 1), repeat=n_axes)
        if offset >= (0,) * n_axes
    ]
    assignments = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        blocks = config.blocks_of(_to_scaled_matrix(vectors.take(rows)))
        radius = config.reach(len(blocks))
        home_cells, local_coords = np.divmod(
            blocks[..., :n_axes].astype(np.int64), radius
        )
        for offset in cell_offsets:
            boundary_distances = (
                np.where(offset > 0, radius - local_coords, local_coords) * offset
            )
            block, row = np.nonzero((boundary_distances**2).sum(axis=2) <= radius**2)
            cell_hashes = np.full(len(row), length, dtype=np.uint64)
            for key_part in (block, *(home_cells[block, row] + offset).T):
                cell_hashes = mixed(cell_hashes) + key_part.astype(np.uint64)
            assignments.append(
                (
                    rows[row],
                    cell_hashes.view(np.int64),
                    block.astype(np.int32),
                    np.full(len(row), not offset.any()),
                )
            )
    rows, cell, block, is_home = map(np.concatenate, zip(*assignments))
    sorted_assignments = to_struct_array(cell=cell, block=block, is_home=is_home).take(
        np.argsort(rows, kind="stable")
    )
    return to_list_array(sorted_assignments, np.bincount(rows))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _search_tile(config: CosineJoin, tile: pa.Table) -> pa.Table:
    """Return each linked vector's link count, weighted by ``copies``, and the ``root`` of its component in the tile."""
    ids = tile["original"].to_numpy()
    duplicate_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(ids), dtype=np.int64)
    roots = np.arange(len(ids))
    for pairs in _find_similar_pairs(config, tile):
        np.add.at(link_counts, pairs.ravel(), duplicate_counts[pairs[::-1]].ravel())
        union_roots(roots, pairs)
    return pa.table({"original": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _find_similar_pairs(config: CosineJoin, tile: pa.Table) -> Iterator[np.ndarray]:
    """Yield the verified pairs assigned to the tile's block, sweeping along a coordinate that the grid does not use."""
    ids = tile["original"].to_numpy()
    is_home = tile["is_home"].to_numpy()
    block = tile["block"][0].as_py()
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    sq_norms = (vectors**2).sum(axis=1)
    blocks = config.blocks_of(vectors)
    radius = config.reach(len(blocks))
    half_sq_norms = (blocks**2).sum(axis=2) / 2

    order = np.argsort(blocks[block, :, -1], kind="stable")
    left_rows, right_rows = (
        order[tile[side].to_numpy()[order]] for side in ("is_left", "is_right")
    )
    # Append two coordinates so that a single dot product tests whether a pair is within the radius.
    probes = np.column_stack(
        [
            blocks[block],
            np.full_like(half_sq_norms[block], -1),
            radius**2 / 2 - half_sq_norms[block],
        ]
    )
    targets = np.column_stack(
        [blocks[block], half_sq_norms[block], np.ones_like(half_sq_norms[block])]
    )[right_rows]
    sweep_coords = blocks[block, right_rows, -1]
    for strip_start in range(0, len(left_rows), ROWS_PER_STRIP):
        strip = left_rows[strip_start : strip_start + ROWS_PER_STRIP]
        start, stop = np.searchsorted(
            sweep_coords,
            blocks[block, strip[[0, -1]], -1] + np.float32([-radius, radius + 1]),
        )
        margins = probes[strip] @ targets[start:stop].T
        in_range = np.flatnonzero(margins.max(axis=0) >= 0)
        candidates = right_rows[start + in_range]
        cosines = (
            vectors[strip]
            @ vectors[candidates].T
            / np.sqrt(np.outer(sq_norms[strip], sq_norms[candidates]))
        )
        is_match = (margins[:, in_range] >= 0) & (cosines >= config.threshold)
        is_match &= ~is_home[candidates] | (ids[strip, None] < ids[candidates])
        candidates = candidates[is_match.any(axis=0)]
        is_match = is_match[:, is_match.any(axis=0)]
        for earlier_block, half_sq_norm in zip(blocks[:block], half_sq_norms):
            is_match &= (
                half_sq_norm[strip, None]
                + half_sq_norm[candidates]
                - earlier_block[strip] @ earlier_block[candidates].T
                > radius**2 / 2
            )
        left, right = np.nonzero(is_match)
        yield np.array([strip[left], candidates[right]])
