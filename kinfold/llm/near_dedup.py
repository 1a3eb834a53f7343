"""Near-duplicate detection with a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each document is sketched as MinHash tokens of its shingles. A tree node picks a few token positions and routes each of
its documents to one child per position, keyed by the document's token at that position. Similar documents are likely
to share at least one path while dissimilar ones diverge quickly, so only the members of small nodes are compared.
Oversized nodes are split further with a higher branching factor, which offsets the recall lost at the extra levels.

Only connected components are needed, which keeps duplicate clusters of any size tractable. Members are first compared
with their node's leader (its smallest ``doc_id``), which connects most clusters with one comparison per document. After
that, only members of different components are compared, and a node counts as small once it has few *outsiders*:
members outside its largest component.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import rebatch_by_bytes
from kinfold.llm.chosen_paths import (
    OVERSIZED_NODE_DEPTH,
    MAX_DEPTH,
    SKETCH_SCHEMA,
    LEVELS_PER_TASK,
    SimilarityConfig,
    Sketches,
    are_similar,
    expand_nodes,
    find_candidate_pairs,
    compute_sketches,
    sparsify_pairs,
    to_token_matrix,
)
from kinfold.llm.frames import (
    map_batches,
    split_by_id_filter,
    text,
    text_udf,
    replicate_to_tiles,
)
from kinfold.operators.components import (
    connected_components,
    connected_components_by_min_node,
)
from kinfold.operators.lookup import lookup
from kinfold.sources.workspace import materialize_with_cleanup, materialize

# Node sizes are counted every LEVELS_PER_COUNT levels, until the outsiders fit in a tile or MAX_COUNTS is reached.
LEVELS_PER_COUNT = OVERSIZED_NODE_DEPTH
MAX_COUNTS = (MAX_DEPTH - LEVELS_PER_TASK + 1) // LEVELS_PER_COUNT
# Each tile is searched by one task and holds at most roughly this many outsiders, plus as many other node members.
TILE_MEMBERS = 1_024


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields one
    shingle; a text with no words yields none and is never linked. Every link is verified against the full shingle sets.
    Rows with a null id are excluded. Rows that share an id are treated as one document, with the union of their links
    and their maximum ``n_shingles``.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), text()
    )
    return materialize_with_cleanup(
        lambda: _find_duplicate_groups(texts, similarity), "near_duplicates"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with each group's smallest ``doc_id`` and all rows with a null id."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, similarity)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    candidates, unaffected = split_by_id_filter(documents, duplicate_ids)
    return unaffected.unionByName(candidates.join(duplicate_ids, "doc_id", "left_anti"))


def _find_duplicate_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    all_sketches = materialize(_sketch_documents(texts, similarity), "sketches")
    unique_sketches = materialize(_deduplicate_sketches(all_sketches), "originals")
    members = materialize_with_cleanup(
        lambda: _assign_initial_nodes(unique_sketches, similarity), "members"
    )
    # Most documents share no node with another document, so filter out their sketches before any later shuffle.
    member_sketches, _ = split_by_id_filter(
        unique_sketches.select("doc_id", *Sketches._fields), members.select("doc_id")
    )
    sketches = materialize(member_sketches, "accompanied")

    leader_pairs = _canonicalize_pairs(members.select("doc_id", "leader"))
    leader_links = _verify_pairs(
        _filter_by_sketch(leader_pairs, sketches, similarity), texts, similarity
    )

    nodes = _split_oversized_nodes(
        _with_components(members, leader_links, "component"), sketches, similarity
    )
    tile_links = _find_links_in_tiles(
        _build_tile_bundles(nodes, sketches), leader_links, texts, similarity
    )

    links = (
        _link_exact_duplicates(all_sketches, unique_sketches)
        .union(leader_links)
        .union(tile_links)
    )
    shingle_counts = all_sketches.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles")
    )
    joined = shingle_counts.join(
        connected_components_by_min_node(links).toDF("doc_id", "component_id"),
        "doc_id",
        "left",
    )
    component = F.coalesce("component_id", "doc_id")
    return joined.withColumns(
        {"component_id": component, "kept": component == F.col("doc_id")}
    )


def _sketch_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc_id`` with its sketch. Avoids a scalar UDF, which would make the executor buffer the texts."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sketch_batch = pa.RecordBatch.from_struct_array(
                compute_sketches(similarity, batch["text"])
            )
            yield sketch_batch.add_column(0, "doc_id", batch["doc_id"])

    return map_batches(
        texts.select("doc_id", "text"),
        sketch_batches,
        f"doc_id bigint, {SKETCH_SCHEMA}",
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct word sequence, with its smallest ``doc_id`` and its number of ``copies``.

    Partial aggregation merges duplicates before the shuffle.
    """
    by_hash = sketches.where(F.col("size") > 0).groupBy("high", "low")
    sketch_aggs = [F.first(name).alias(name) for name in Sketches._fields]
    return by_hash.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *sketch_aggs
    )


def _link_exact_duplicates(
    sketches: DataFrame, unique_sketches: DataFrame
) -> DataFrame:
    """Map each ``doc_id`` to its ``original``, which is null if the text has no words or no exact duplicate."""
    duplicated = unique_sketches.where(F.col("copies") > 1).select(
        "high", "low", "copies", F.col("doc_id").alias("original")
    )
    # All texts without words share one hash. Set their join key to null so they are spread out instead of causing skew.
    keyed = sketches.withColumn("high", F.when(F.col("size") > 0, F.col("high")))
    joined = lookup(keyed, duplicated, ["high", "low"], "copies", spread_by="doc_id")
    return joined.select("doc_id", "original")


def _assign_initial_nodes(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``node`` and ``leader`` for the nodes with multiple members in the first counting round."""
    members = _descend_to_child_nodes(
        sketches.withColumn("nodes", F.lit(similarity.roots)), similarity, 0, "doc_id"
    )
    members = materialize(members, "paths")
    node_stats = members.groupBy("node").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    joined = lookup(
        members,
        node_stats.where(F.col("members") > 1),
        ["node"],
        "members",
        spread_by="doc_id",
    )
    return joined.where(F.col("leader").isNotNull()).drop("members")


def _descend_to_child_nodes(
    members: DataFrame, similarity: SimilarityConfig, depth: int, *keep_cols: str
) -> DataFrame:
    """Route ``members`` from their ``nodes`` at ``depth`` down ``LEVELS_PER_COUNT`` levels, without a shuffle."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pc.list_parent_indices(batch["nodes"]).to_numpy()
            nodes = batch["nodes"].flatten().to_numpy()
            for level in depth + np.arange(LEVELS_PER_COUNT):
                rows, nodes = expand_nodes(
                    similarity, to_token_matrix(batch["tokens"]), rows, nodes, level
                )
            yield batch.select(keep_cols).take(rows).append_column(
                "node", pa.array(nodes)
            )

    schema = ", ".join(f"{name} bigint" for name in (*keep_cols, "node"))
    return members.select(*keep_cols, "tokens", "nodes").mapInArrow(descend, schema)


def _split_oversized_nodes(
    members: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-component nodes, splitting each node until its outsiders fit in a tile."""
    fits_in_tile = F.col("outsiders") <= TILE_MEMBERS
    completed = []
    pending = _find_multi_component_nodes(members, LEVELS_PER_COUNT)
    while len(completed) + 1 < MAX_COUNTS and pending.where(~fits_in_tile).count():
        completed.append(pending.where(fits_in_tile))
        oversized = pending.where(~fits_in_tile).select(
            "doc_id", "component", F.array("node").alias("nodes")
        )
        depth = len(completed) * LEVELS_PER_COUNT
        children = _descend_to_child_nodes(
            oversized.join(sketches, "doc_id"), similarity, depth, "doc_id", "component"
        )
        pending = _find_multi_component_nodes(children, depth + LEVELS_PER_COUNT)
    return reduce(DataFrame.union, completed, pending)


def _find_multi_component_nodes(members: DataFrame, depth: int) -> DataFrame:
    """Return the members of multi-component nodes with each node's ``largest`` component, ``outsiders``, ``depth``."""
    members = members.select("node", "doc_id", "component")
    component_sizes = members.groupBy("node", "component").count()
    node_stats = component_sizes.groupBy("node").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(F.struct("count", "component")).component.alias("largest"),
    )
    joined = lookup(
        members,
        node_stats.where(F.col("outsiders") > 0),
        ["node"],
        "members",
        spread_by="doc_id",
    )
    return materialize(
        joined.where(F.col("outsiders").isNotNull()), "nodes"
    ).withColumn("depth", F.lit(depth))


def _build_tile_bundles(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the sketches in each ``tile``. Large nodes span several tiles; a ``bundle`` is searched as one group."""
    n_rows, n_cols = (
        F.ceil(F.col(name) / TILE_MEMBERS) for name in ("outsiders", "members")
    )
    tiles = replicate_to_tiles(
        nodes.join(sketches, "doc_id"),
        "doc_id",
        F.col("component") != F.col("largest"),
        n_rows,
        n_cols,
    )
    tile_id = F.xxhash64("node", "row", "column").alias("tile")
    tiles = tiles.select("doc_id", "component", "depth", *Sketches._fields, tile_id)
    return tiles.withColumn(
        "bundle", F.pmod("tile", F.lit(math.ceil(4 * nodes.count() / TILE_MEMBERS) + 1))
    )


def _find_links_in_tiles(
    tiles: DataFrame, known: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links that, together with the ``known`` links, connect all similar pairs in ``tiles``.

    A bundle with more candidate pairs than rows first emits only enough pairs to connect its components. If any of
    those fails verification, the bundle is searched again and emits every pair that is still unconnected.
    """

    def generate_candidates(bundle: pa.Table) -> pa.Table:
        pairs, is_sparsified = sparsify_pairs(
            _search_bundle(bundle, similarity), bundle["component"].to_numpy()
        )
        id_pairs = _to_id_pairs(bundle, pairs)
        bundle_id = (
            bundle["bundle"][0] if is_sparsified else pa.scalar(None, pa.int64())
        )
        return id_pairs.append_column("bundle", pa.repeat(bundle_id, len(id_pairs)))

    def find_unconnected_pairs(bundle: pa.Table) -> pa.Table:
        components = bundle["reached"].to_numpy()
        unconnected = [
            pairs[:, np.not_equal(*components[pairs])]
            for pairs in _search_bundle(bundle, similarity)
        ]
        return _to_id_pairs(bundle, np.hstack(unconnected))

    candidates = materialize(
        tiles.groupBy("bundle").applyInArrow(
            generate_candidates, "a bigint, b bigint, bundle bigint"
        ),
        "offers",
    )
    links = _verify_pairs(candidates.select("a", "b").distinct(), texts, similarity)
    false_positives = candidates.where(F.col("bundle").isNotNull()).join(
        links, ["a", "b"], "left_anti"
    )
    if false_positives.isEmpty():
        return links
    retry_tiles = _with_components(tiles, known.union(links), "reached").join(
        false_positives, "bundle", "left_semi"
    )
    remaining_pairs = retry_tiles.groupBy("bundle").applyInArrow(
        find_unconnected_pairs, "a bigint, b bigint"
    )
    return links.union(_verify_pairs(remaining_pairs.distinct(), texts, similarity))


def _search_bundle(
    bundle: pa.Table, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield candidate pairs of rows from different components, in batches of bounded size."""
    keys, depths, labels = (
        bundle[name].to_numpy() for name in ("tile", "depth", "component")
    )
    return find_candidate_pairs(
        similarity,
        Sketches.of(*bundle.select(Sketches._fields).columns),
        keys,
        depths,
        labels,
    )


def _to_id_pairs(bundle: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Convert ``pairs`` of row indices to distinct ``doc_id`` pairs, with the smaller id in ``a``."""
    return pa.table(
        list(np.unique(np.sort(bundle["doc_id"].to_numpy()[pairs], axis=0), axis=1)),
        ["a", "b"],
    )


def _with_components(members: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Add the column ``name`` with the connected component of each ``doc_id`` in the graph of ``links``."""
    labelled = members.join(
        connected_components(links).toDF("doc_id", name), "doc_id", "left"
    )
    return labelled.withColumn(name, F.coalesce(name, "doc_id"))


def _filter_by_sketch(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``pairs`` whose sketches are similar enough to be a possible match."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch_cols = [
                pa.chunked_array([batch[f"{name}_a"], batch[f"{name}_b"]])
                for name in Sketches._fields
            ]
            match_indices, _ = Sketches.of(*sketch_cols).plausible(
                similarity, np.arange(2 * len(batch)).reshape(2, -1)
            )
            yield batch.select(["a", "b"]).take(match_indices)

    return _join_pair_documents(pairs, sketches).mapInArrow(
        filter_batches, "a bigint, b bigint"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``pairs`` whose full shingle sets meet the similarity threshold.

    Texts are prefiltered by id, so few texts outside the pairs are shuffled.
    """

    def compute_links() -> DataFrame:
        candidates = materialize(pairs, "candidates")
        candidate_texts, _ = split_by_id_filter(
            texts, candidates.select(F.explode(F.array("a", "b")))
        )
        text_pairs = _join_pair_documents(candidates, candidate_texts.distinct())
        is_link = text_udf(partial(are_similar, similarity), "boolean")(
            "text_a", "text_b"
        )
        return (
            text_pairs.withColumn("is_link", is_link).where("is_link").select("a", "b")
        )

    return materialize_with_cleanup(compute_links, "links")


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    non_self_pairs = pairs.where(pairs[0] != pairs[1])
    return non_self_pairs.select(
        F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")
    ).distinct()


def _join_pair_documents(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``documents`` to both sides of ``pairs``. Leaders are joined last so that AQE can split a skewed key."""
    for side in "ba":
        side_docs = documents.toDF(
            *[
                side if name == "doc_id" else f"{name}_{side}"
                for name in documents.columns
            ]
        )
        pairs = pairs.join(side_docs, side)
    return pairs
