"""Shared streaming helpers for processing available micro-batches and updating running totals."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.outputs import JobOutput


def process_available_batches(
    batch_fn: Callable[[DataFrame, int], None], stream_df: DataFrame, output: JobOutput
) -> None:
    """Call ``batch_fn`` with each micro-batch available since the job's checkpoint and its batch id, then stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_fn(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", output.path("checkpoint")
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_totals(
    totals_table: KeyedTable,
    batch_id: int,
    derived_columns: Mapping[str, Column],
    added_df: DataFrame,
    removed_df: DataFrame | None = None,
) -> None:
    """Upsert the totals for the keys in ``added_df``: previous counters plus ``added_df`` minus ``removed_df``.

    Only changed rows are summed, so the cost of a batch does not depend on group size.
    ``derived_columns`` defines the columns computed from the counters.
    """
    counter_columns = [
        name for name in added_df.columns if name not in totals_table.keys
    ]
    combined_df = (
        totals_table.before(batch_id, added_df)
        .select(*added_df.columns)
        .unionByName(added_df)
    )
    if removed_df is not None:
        combined_df = combined_df.unionByName(
            removed_df.withColumns({name: -F.col(name) for name in counter_columns})
        )
    totals_df = combined_df.groupBy(*totals_table.keys).agg(
        *[F.sum(name).alias(name) for name in counter_columns]
    )
    totals_table.upsert(totals_df.withColumns(dict(derived_columns)), batch_id)
