"""Streaming jobs that ingest and score incoming passenger records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions import protected
from kinfold.functions.traits import null_as_false
from kinfold.functions.votes import apply_threshold, equal_vote
from kinfold.operators.rules import PROTECTED_BY_TICKET
from kinfold.operators.versions import get_latest_per_key, filter_newer_records
from kinfold.session import run_concurrently
from kinfold.sources import files, tables
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.manifests import parse_manifest_lines
from kinfold.sources.outputs import JobOutput
from kinfold.sources.schemas import PASSENGER_FIELDS, TABLE_SCHEMAS
from kinfold.streaming.batches import process_available_batches

# Ordering columns for deduplication: the line that sorts last is kept for each passenger.
LINE_ORDER = ("exported_at", "file_name", "line_no")

CURRENT_PASSENGERS_SCHEMA = (
    f"{TABLE_SCHEMAS['train_passengers']}, split string, origin string, "
    "exported_at timestamp, file_name string, line_no bigint"
)
QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['manifest_lines']}, status string"
SCORED_PASSENGERS_SCHEMA = (
    "passenger_id bigint, prob double, model_pred int, survived int, corrected boolean"
)


def stream_manifest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert streamed CSV lines into the passenger table, keeping the latest valid line per passenger.

    Each record stores the export time, file name and line number of its source line, so an older line that
    arrives late is ignored. Invalid lines are written to the ``quarantine`` table.
    """
    output = JobOutput(spark, "stream_manifest_upsert", output_dir)
    passengers_table = KeyedTable(
        spark, output.path("passengers"), CURRENT_PASSENGERS_SCHEMA, ["passenger_id"]
    )
    passengers_table.initialize(
        tables.read_passengers(spark, data_dir).withColumn("origin", F.lit("kept"))
    )
    quarantine_table = KeyedTable(
        spark,
        output.path("quarantine"),
        QUARANTINE_SCHEMA,
        ["file_name", "line_no"],
        passengers_table.buckets,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("status") == "ok"
        quarantine_table.upsert(batch_df.where(~is_valid).distinct(), batch_id)
        latest_df = get_latest_per_key(
            batch_df.where(is_valid).drop("raw_line"), passengers_table.keys, LINE_ORDER
        )
        # Any line supersedes the initial snapshot, so only look up rows written by previous batches.
        previous_df = passengers_table.before(batch_id, latest_df, changed_only=True)
        passengers_table.upsert(
            filter_newer_records(
                latest_df, previous_df, passengers_table.keys, LINE_ORDER
            ),
            batch_id,
        )

    stream_df = tables.read_table_stream(
        spark, data_dir, "manifest_lines", files_per_batch
    )
    process_available_batches(merge_batch, parse_manifest_lines(stream_df), output)
    return passengers_table.read().select(
        *dict.fromkeys(("passenger_id", "split", "origin", *PASSENGER_FIELDS))
    )


def stream_score_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Predict survival for incoming passengers from stored scores and apply ticket-evidence corrections.

    A woman or child is predicted to die if all labelled women and children on the same ticket died. Each passenger
    is appended once to the ``predictions`` table, which is returned.
    """
    output = JobOutput(spark, "stream_score_passengers", output_dir)
    is_protected = protected.by_title_or_age()
    train_df = tables.read_train_passengers(spark, data_dir).withColumn(
        "protected", is_protected
    )
    votes_df = tables.read_table(spark, data_dir, "test_scores").select(
        "passenger_id",
        equal_vote().alias("prob"),
        apply_threshold(equal_vote()).alias("model_pred"),
    )
    # Write the lookup tables once, bucketed by key, so each micro-batch reads only the buckets it needs.
    evidence_table, votes_table = run_concurrently(
        spark,
        lambda: KeyedTable.of(
            PROTECTED_BY_TICKET.totals(train_df),
            output.path("evidence"),
            PROTECTED_BY_TICKET.keys,
        ),
        lambda: KeyedTable.of(votes_df, output.path("votes"), ["passenger_id"]),
    )
    is_corrected = null_as_false(
        is_protected
        & (F.col("model_pred") == 1)
        & PROTECTED_BY_TICKET.everyone.all_died
    )
    survived = F.when(is_corrected, 0).otherwise(F.col("model_pred"))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = PROTECTED_BY_TICKET.attach(
            batch_df, evidence_table.find(batch_df)
        ).join(votes_table.find(batch_df), "passenger_id", "left")
        predictions_df = scored_df.select(
            *votes_df.columns,
            survived.alias("survived"),
            is_corrected.alias("corrected"),
        )
        # A replayed batch overwrites its own partition, which makes the write idempotent.
        output.write_table(f"predictions/batch={batch_id}", predictions_df)

    files.touch(spark, output.path("predictions/_CREATED"))
    stream_df = tables.read_table_stream(
        spark, data_dir, "test_passengers", files_per_batch
    )
    process_available_batches(score_batch, tables.prepare_passengers(stream_df), output)
    return (
        spark.read.schema(SCORED_PASSENGERS_SCHEMA)
        .parquet(output.path("predictions"))
        .drop("batch")
    )
