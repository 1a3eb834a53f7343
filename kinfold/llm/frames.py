"""DataFrame and column helpers shared by the operators."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import slice_by_bytes

# Size of the bitmap filter used by ``split_by_id_filter``, in 64-bit words.
BITMAP_FILTER_WORDS = 2**20


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def variant() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id`` but different texts."""
    return F.hash("text").alias("variant")


def fingerprint(value: Column) -> list[Column]:
    """Return a 128-bit hash as the columns ``high`` and ``low``; 64 bits would collide among billions of values."""
    return [
        F.xxhash64(F.lit(seed), value).alias(name)
        for seed, name in enumerate(("high", "low"))
    ]


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-bounded slices of the text column and any further columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*[column[chunk] for column in columns])
                for chunk in slice_by_bytes(columns[0])
            ]
        )

    # Mark the UDF nondeterministic, or the optimizer inlines it into downstream filters and evaluates it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, releasing unused memory to the OS at the start and end of each task.

    Python workers are reused, so their allocators would otherwise retain one stage's memory through all later stages.
    """

    def apply_and_release_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(apply_and_release_memory, schema)


def _release_unused_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer use the C allocator rather than the Arrow pool. Only glibc supports trimming it.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def temp_column_name() -> str:
    """Return a unique column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as top-level columns, evaluating the struct only once."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_expr)
    return struct_df.withColumns(
        {
            field: struct_df[temp_col][field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_findings(
    documents_df: DataFrame, findings_df: DataFrame, finding: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of each document's distinct ``finding`` values.

    The materialized ``findings_df`` is joined to the documents on ``doc_id`` and ``variant``.
    """
    aggregated_df = findings_df.groupBy("doc_id", "variant").agg(F.collect_set(finding))
    lookup_df = aggregated_df.toDF(
        f"{output_col}_id", f"{output_col}_variant", output_col
    )
    candidates_df, unmatched_df = split_by_id_filter(
        documents_df, findings_df.select("doc_id")
    )
    joined_df = candidates_df.join(
        lookup_df,
        (F.col("doc_id") == lookup_df[0]) & (variant() == lookup_df[1]),
        "left",
    ).drop(*lookup_df.columns[:2])
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def split_by_id_filter(
    documents_df: DataFrame, ids_df: DataFrame, key_col: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split the documents into those whose ``key_col`` may be in the single-column ``ids_df``, and the rest.

    The ids are hashed into a fixed-size bitmap filter, which is broadcast to avoid shuffling the texts. Its false
    positive rate grows with the number of ids.
    """

    def word_index(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(BITMAP_FILTER_WORDS))

    def bit_mask(doc_id: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(doc_id), F.lit(64))
        )

    bitmap_df = (
        ids_df.groupBy(word_index(ids_df[0]))
        .agg(F.bit_or(bit_mask(ids_df[0])))
        .toDF(temp_column_name(), temp_column_name())
    )
    is_bit_set = (word_index(F.col(key_col)) == bitmap_df[0]) & (
        bit_mask(F.col(key_col)).bitwiseAND(bitmap_df[1]) != 0
    )
    return tuple(
        documents_df.join(F.broadcast(bitmap_df), is_bit_set, how)
        for how in ("left_semi", "left_anti")
    )


def replicate_to_tiles(
    members_df: DataFrame,
    key_col: str,
    is_probe: Column,
    n_rows: Column,
    n_columns: Column,
) -> DataFrame:
    """Partition the cross join of a group's probes with all its members into ``n_rows`` * ``n_columns`` tiles.

    Each member is replicated to every tile that needs it, with the tile's ``row`` and ``column`` and flags for whether
    it acts as a probe (``is_left``) or a member (``is_right``) there. Each probe-member pair occurs in exactly one tile.
    """

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    row_bucket, column_bucket = (
        F.pmod(F.xxhash64(key_col, F.lit(axis)), size)
        for axis, size in enumerate((n_rows, n_columns))
    )
    left_tiles = F.transform(
        F.sequence(F.lit(0), n_columns - 1),
        lambda column: make_tile(row_bucket, column),
    )
    right_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda row: make_tile(row, column_bucket)
    )
    tiles = F.when(is_probe, F.array_union(left_tiles, right_tiles)).otherwise(
        right_tiles
    )
    side_flags = {
        "is_left": is_probe & (F.col("row") == row_bucket),
        "is_right": F.col("column") == column_bucket,
    }
    return members_df.select("*", F.inline(tiles)).withColumns(side_flags)


def is_sampled(fraction: float | Column) -> Column:
    """Return a hash-based predicate that selects about ``fraction`` of the documents, regardless of order or partitioning."""
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    return F.pmod(F.xxhash64(sampling_key), F.lit(2**52)) < fraction * F.lit(
        float(2**52)
    )


def bounded_sample(documents_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` documents, or return all of them if there are no more than that."""
    return documents_df.where(is_sampled(sample_size / max(documents_df.count(), 1)))
