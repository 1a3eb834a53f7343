"""The training table shared by all fits of an experiment, with each fit's passengers encoded by its own encoder.

MLlib runs one Spark job per fit and iteration, and an ensemble has up to 900 fits. Here one query runs an iteration for
all fits: tasks emit partial aggregates, such as histograms, and Spark sums them and computes the update.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from kinfold.learning.blocks import (
    Block,
    blocks_of,
    encode_composite_key,
    find_run_starts,
    serialize_array,
)
from kinfold.learning.encoding import (
    CategoryIndex,
    Encoder,
    fit_encoders,
    input_columns,
)
from kinfold.operators.features import FeatureSet
from kinfold.sources.workspace import checkpoint

# Rows are narrow but expensive to process; sizing partitions by bytes would leave most cores idle.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 250_000
PASSENGERS_PER_ROW = 16_384
# One raw input row uses about as much task memory as this many binned rows, or this many sampling keys.
CELLS_PER_ROW = 2
SAMPLING_KEYS_PER_ROW = 16
# Aggregates are much smaller than their input, so this many tasks share a shuffle partition once every core has one.
TASKS_PER_REDUCER = 3
# Training repeats one simple query hundreds of times, so query planning must be cheap.
SHORT_QUERY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Keep batches small because a single row may hold megabytes.
    "spark.sql.inMemoryColumnarStorage.batchSize": "16",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Read each stored file as one partition.
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

# Maps a block to output rows, as named columns. A scalar is broadcast to a constant column.
BlockRowsFn = Callable[[Block], Iterable[Mapping[str, np.ndarray | int]]]
BlockColumnsFn = Callable[[Block], Mapping[str, np.ndarray]]
BlockReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Block]]
# A fitted model predicts probabilities for a block's rows, using the parameters of the block's fit.
Model = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class TrainingSet:
    """Encoded passengers, cached for the duration of a ``with`` block. Large fits span multiple partitions.

    Each row of ``rows`` holds a ``fit`` and many of its passengers packed into array columns, which are cheap to send
    to a task. ``is_compact`` means that only the sampling keys (``lot``) make the fits too large for a single task.
    ``cell_size`` is the mean number of passengers per cell (see :meth:`pooled`).
    """

    rows: DataFrame
    features: FeatureSet
    categories: CategoryIndex
    shared_encoders: Broadcast
    is_compact: bool = False
    cell_size: float = 1.0

    @classmethod
    def of(
        cls, df: DataFrame, features: FeatureSet, fits: int, binned: bool = False
    ) -> TrainingSet:
        """Encode the training rows of ``df``, which has one row per passenger and fit. Tree models need ``binned``."""
        categories, encoders = fit_encoders(df, features, fits, binned)
        sampling_key = F.xxhash64("passenger_id").alias("lot")
        encoded_df = categories.encode(df.where("is_fitted")).select(
            "fit", sampling_key, "survived", *input_columns(features)
        )
        fit_sizes = dict(encoded_df.groupBy("fit").count().collect())
        num_tasks = estimate_task_count(
            df.sparkSession, sum(fit_sizes.values()), sum(fit_sizes.values())
        )
        partitioned_df = _repartition_by_fit(
            encoded_df,
            [fit_sizes.get(fit, 0) for fit in range(fits)],
            F.col("lot"),
            num_tasks,
        )
        table = cls(
            partitioned_df,
            features,
            categories,
            df.sparkSession.sparkContext.broadcast(encoders),
        )
        if binned:
            return table.pooled()
        return replace(
            table,
            rows=_checkpoint_in_new_session(
                table.with_columns(lambda _: {}, {}).rows, num_tasks
            ),
        )

    def __enter__(self) -> Self:
        self.rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()

    @property
    def encoders(self) -> list[Encoder]:
        """The encoder for each fit."""
        return self.shared_encoders.value

    def passengers(self, *columns: str) -> DataFrame:
        """Explode the arrays into one row per fit and passenger, selecting ``columns`` (all by default)."""
        return self.rows.select(
            "fit", F.inline(F.arrays_zip(*(columns or self.rows.columns[1:])))
        )

    def without_lots(self) -> Self:
        """Drop the sampling keys to reduce the data sent to tasks, for learners that do not sample rows."""
        return replace(self, rows=self.rows.drop("lot"))

    def summarize(self, function: BlockRowsFn, schema: str | StructType) -> DataFrame:
        """Apply ``function`` to each block (one fit's rows within a partition) and return the rows it emits."""
        df, read = self._blocks()
        return df.mapInArrow(partial(_map_blocks, function, read), schema)

    def with_columns(
        self, function: BlockColumnsFn, column_types: Mapping[str, DataType]
    ) -> TrainingSet:
        """Add the columns declared in ``column_types``, computed by ``function``."""
        _, *fields = self.rows.schema
        column_types = {
            field.name: getattr(field.dataType, "elementType", field.dataType)
            for field in fields
        } | column_types
        return self._mapped(
            lambda block: Block(
                block.fit, block.columns | function(block), block.encoder
            ),
            column_types,
        )

    def derived(
        self,
        function: BlockColumnsFn,
        names: Sequence[str],
        keep_columns: Sequence[str],
    ) -> TrainingSet:
        """Return ``keep_columns`` and the columns ``names`` computed by ``function``, serialised for repeated reads.

        Spark copies arrays element by element but binary values in bulk, so each column is stored as binary.
        """
        (df, read), columns = self._blocks(), [*keep_columns, *names]
        schema = ", ".join(["fit int", *[f"{name} binary" for name in columns]])
        serialized_df = df.mapInArrow(
            partial(_serialize_blocks, function, columns, read), schema
        )
        return TrainingSet(
            serialized_df, self.features, self.categories, self.shared_encoders
        )

    @property
    def cell_columns(self) -> list[str]:
        """The columns of a pooled table that have one value per cell."""
        return [name for name in self.rows.columns if name not in ("fit", "lot")]

    def pooled(self) -> TrainingSet:
        """Group each fit's passengers with identical bins, category codes and label into *cells* for tree training.

        Every passenger's sampling key is retained, so trees sample and count them exactly as they would ungrouped.
        """
        int_columns = [
            "survived",
            "members",
            *[f"{name}_code" for name in self.features.categorical],
        ]
        column_types = dict.fromkeys(int_columns, IntegerType()) | {
            f"{name}_bin": ByteType() for name in self.features.numeric
        }
        column_types["lot"] = LongType()
        locally_pooled, (unpooled_df, read) = (
            self._mapped(Block.pooled, column_types),
            self.without_lots()._blocks(),
        )
        counts_df = unpooled_df.mapInArrow(
            partial(_map_blocks, _count_pooled_sizes, read),
            "fit bigint, cells bigint, passengers bigint",
        )
        cell_counts, passenger_counts = np.zeros(
            (2, len(self.encoders)), dtype=np.int64
        )
        for fit, *counts in (
            counts_df.groupBy("fit").sum("cells", "passengers").collect()
        ):
            cell_counts[fit], passenger_counts[fit] = counts
        fit_sizes = np.ceil(
            np.maximum(
                cell_counts / CELLS_PER_ROW, passenger_counts / SAMPLING_KEYS_PER_ROW
            )
        ).astype(np.int64)
        num_tasks = estimate_task_count(
            self.rows.sparkSession, passenger_counts.sum(), fit_sizes.sum()
        )
        if fit_sizes.min() > MAX_ROWS_PER_TASK:
            # All fits span partitions anyway. Each tree level waits for its last task, so balance tasks across cores.
            num_tasks += (
                -num_tasks % self.rows.sparkSession.sparkContext.defaultParallelism
            )
        repartitioned = replace(
            locally_pooled,
            rows=_repartition_by_fit(
                locally_pooled.rows, fit_sizes, F.col("lot")[0], num_tasks
            ),
        )
        pooled_df = _checkpoint_in_new_session(
            repartitioned._mapped(Block.pooled, column_types).rows, num_tasks
        )
        is_compact = (
            cell_counts.max() / CELLS_PER_ROW <= MAX_ROWS_PER_TASK < fit_sizes.max()
        )
        return replace(
            repartitioned,
            rows=pooled_df,
            is_compact=is_compact,
            cell_size=passenger_counts.sum() / max(cell_counts.sum(), 1),
        )

    def compacted(self) -> Self:
        """Drop the sampling keys and repartition to one partition per fit. Intended for ``is_compact`` tables."""
        return replace(
            self,
            rows=self.rows.drop("lot").repartitionById(
                len(self.encoders), F.col("fit")
            ),
        )

    def _blocks(self) -> tuple[DataFrame, BlockReader]:
        """Return the DataFrame sent to tasks and a reader that decodes its Arrow batches into blocks."""
        encoders = self.shared_encoders
        return self.rows, lambda batches: blocks_of(batches, encoders.value)

    def _mapped(
        self, function: Callable[[Block], Block], column_types: Mapping[str, DataType]
    ) -> TrainingSet:
        array_fields = [
            StructField(name, ArrayType(data_type))
            for name, data_type in column_types.items()
        ]
        (df, read), schema = self._blocks(), StructType(
            [StructField("fit", IntegerType()), *array_fields]
        )
        packed_df = df.mapInArrow(
            partial(_pack_blocks, function, list(column_types), read), schema
        )
        return TrainingSet(
            packed_df, self.features, self.categories, self.shared_encoders
        )


def estimate_task_count(
    spark: SparkSession, processed_rows: int, in_memory_rows: int
) -> int:
    """Estimate the tasks needed to keep the cores busy with ``processed_rows`` and to hold ``in_memory_rows``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(processed_rows / MIN_ROWS_PER_TASK),
    )
    return max(1, parallelism, math.ceil(in_memory_rows / MAX_ROWS_PER_TASK))


def create_short_query_session(spark: SparkSession, num_tasks: int) -> SparkSession:
    """Create a session tuned to aggregate the output of ``num_tasks`` tasks, leaving the caller's config unchanged."""
    session = spark.newSession()
    num_reducers = max(
        min(num_tasks, spark.sparkContext.defaultParallelism),
        math.ceil(num_tasks / TASKS_PER_REDUCER),
    )
    storage_conf = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    for key, value in (
        storage_conf | SHORT_QUERY_CONF | {"spark.sql.shuffle.partitions": num_reducers}
    ).items():
        session.conf.set(key, value)
    return session


def _repartition_by_fit(
    df: DataFrame, fit_sizes: Sequence[int], sampling_key: Column, num_tasks: int
) -> DataFrame:
    """Range-partition ``df`` by fit, using ``fit_sizes`` to keep the partitions roughly equal in size.

    A fit is split across partitions only if it is too large for one task.
    """
    offsets = np.cumsum([0, *fit_sizes]).tolist()
    start, end = (F.lit(offsets)[F.col("fit") + shift] for shift in (0, 1))
    fraction = F.when(
        end - start > MAX_ROWS_PER_TASK, F.pmod(sampling_key, F.lit(2**30)) / 2**30
    ).otherwise(0.5)
    position = start + (end - start) * fraction
    partitioned_df = df.repartitionById(
        num_tasks, F.floor(position * num_tasks / max(offsets[-1], 1)).cast("int")
    )
    return partitioned_df.sortWithinPartitions("fit", sampling_key)


def _checkpoint_in_new_session(df: DataFrame, num_tasks: int) -> DataFrame:
    """Checkpoint ``df`` and return it bound to a new short-query session."""
    spark = df.sparkSession
    view_name = f"training_{uuid.uuid4().hex}"
    checkpoint(df).createGlobalTempView(view_name)
    try:
        return create_short_query_session(spark, num_tasks).table(
            f"global_temp.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _map_blocks(
    function: BlockRowsFn, read: BlockReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read(batches):
        for columns in function(block):
            yield pa.record_batch(
                dict(zip(columns, np.broadcast_arrays(*columns.values())))
            )


def _count_pooled_sizes(block: Block) -> list[Mapping[str, np.ndarray | int]]:
    """Count the cells that :meth:`Block.pooled` would produce and the passengers they would contain."""
    cell_keys = np.sort(
        encode_composite_key([block["survived"], *block.binned().values()])
    )
    return [
        {
            "fit": block.fit,
            "cells": [len(find_run_starts([cell_keys], len(block)))],
            "passengers": block.members.sum(),
        }
    ]


def _pack_blocks(
    function: Callable[[Block], Block],
    names: list[str],
    read: BlockReader,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in read(batches):
        for chunk in function(block).parts(PASSENGERS_PER_ROW):
            arrays = {
                name: pa.ListArray.from_arrays([0, len(chunk[name])], chunk[name])
                for name in names
            }
            yield pa.record_batch({"fit": pa.array([block.fit], pa.int32()), **arrays})


def _serialize_blocks(
    function: BlockColumnsFn,
    names: list[str],
    read: BlockReader,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in read(batches):
        columns = block.columns | function(block)
        for chunk in Block(
            block.fit, {name: columns[name] for name in names}, block.encoder
        ).parts(PASSENGERS_PER_ROW):
            serialized = {name: [serialize_array(chunk[name])] for name in names}
            yield pa.record_batch(
                {"fit": pa.array([block.fit], pa.int32()), **serialized}
            )
