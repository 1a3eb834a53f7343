"""Streaming jobs that incrementally update ticket evidence and accuracy metrics from outcomes and scores.

Late data is always counted, so none of the jobs uses a watermark. State and static lookup tables are bucketed
by key, and each micro-batch reads only the buckets for its own keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.reshape import unpivot_values
from kinfold.functions.votes import array_mean, is_right, probabilities
from kinfold.operators.evidence import Evidence
from kinfold.operators.versions import (
    REPORT_ORDER,
    get_latest_outcomes,
    filter_newer_records,
)
from kinfold.session import run_concurrently
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.outputs import JobOutput
from kinfold.sources.schemas import STORED_MODELS, TABLE_SCHEMAS
from kinfold.sources.tables import (
    read_labels,
    read_submissions,
    read_table,
    read_table_stream,
)
from kinfold.streaming.batches import upsert_totals, process_available_batches

REPORTED_LABELS_SCHEMA = f"{TABLE_SCHEMAS['outcome_reports']}, ticket string"
TICKET_EVIDENCE_SCHEMA = "ticket string, labelled bigint, reported bigint, survivors bigint, survival_rate double, verdict string"
_FIT_SCORE_FIELDS = ", ".join(
    ["repeat_no int", "fold_no int", *[f"p_{model} double" for model in STORED_MODELS]]
)
RECEIVED_SCORES_SCHEMA = f"passenger_id bigint, run_no int, survived int, fits array<struct<{_FIT_SCORE_FIELDS}>>"
PROGRESS_SCHEMA = "run_no int, model string, scores bigint, passengers bigint, correct bigint, accuracy double"
DAILY_ACCURACY_SCHEMA = "submission string, report_date date, reports bigint, correct bigint, accuracy double"

SECONDS_PER_DAY = 86_400


def stream_ticket_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain outcome counts per ticket; a revised report replaces the previous one.

    Returns the stored ``evidence`` table: one row per ticket with a labelled passenger, including its ``verdict``.
    """
    output = JobOutput(spark, "stream_ticket_evidence", output_dir)
    evidence_table = KeyedTable(
        spark, output.path("evidence"), TICKET_EVIDENCE_SCHEMA, ["ticket"]
    )
    evidence = Evidence(F.col("labelled"), F.col("survivors"))
    derived_columns = {"survival_rate": evidence.rate, "verdict": evidence.verdict}
    train_df = read_table(spark, data_dir, "train_passengers").withColumn(
        "report_id", F.lit(None)
    )
    test_df = read_table(spark, data_dir, "test_passengers").select(
        "passenger_id", "ticket"
    )
    tickets_table, _ = run_concurrently(
        spark,
        lambda: KeyedTable.of(test_df, output.path("tickets"), ["passenger_id"]),
        lambda: evidence_table.initialize(
            _aggregate_ticket_counts(train_df).withColumns(derived_columns)
        ),
    )
    labels_table = KeyedTable(
        spark,
        output.path("labels"),
        REPORTED_LABELS_SCHEMA,
        ["passenger_id"],
        tickets_table.buckets,
    )

    def merge_batch(reports_df: DataFrame, batch_id: int) -> None:
        latest_df = tickets_table.find(reports_df).join(
            get_latest_outcomes(reports_df), "passenger_id"
        )
        newer_df = filter_newer_records(
            latest_df,
            labels_table.before(batch_id, reports_df),
            labels_table.keys,
            REPORT_ORDER,
        )
        upserted_df = labels_table.upsert(newer_df, batch_id)
        replaced_df = labels_table.before(batch_id, upserted_df)
        upsert_totals(
            evidence_table,
            batch_id,
            derived_columns,
            _aggregate_ticket_counts(upserted_df),
            _aggregate_ticket_counts(replaced_df),
        )

    process_available_batches(
        merge_batch,
        read_table_stream(spark, data_dir, "outcome_reports", files_per_batch),
        output,
    )
    return evidence_table.read()


def stream_cv_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each model's out-of-fold accuracy per run as the scores of individual fits arrive.

    Retried fits are deduplicated, however late they arrive. Returns the stored ``progress`` table.
    """
    output = JobOutput(spark, "stream_cv_progress", output_dir)
    labels_table = KeyedTable.of(
        read_labels(spark, data_dir), output.path("labels"), ["passenger_id"]
    )
    received_table = KeyedTable(
        spark,
        output.path("received"),
        RECEIVED_SCORES_SCHEMA,
        ["passenger_id", "run_no"],
        labels_table.buckets,
    )
    progress_table = KeyedTable(
        spark, output.path("progress"), PROGRESS_SCHEMA, ["run_no", "model"]
    )
    derived_columns = {"accuracy": F.col("correct") / F.col("passengers")}
    # The state per train passenger and run is a set of scores, so a retried fit contributes only one entry.
    distinct_fits = F.sort_array(
        F.collect_set(F.struct("repeat_no", "fold_no", *probabilities().values()))
    ).alias("fits")

    def merge_batch(scores_df: DataFrame, batch_id: int) -> None:
        previous_df = received_table.before(batch_id, scores_df)
        previous_scores_df = previous_df.select(
            *received_table.keys, "survived", F.inline("fits")
        )
        combined_df = previous_scores_df.unionByName(
            labels_table.find(scores_df).join(scores_df, "passenger_id")
        )
        upserted_df = received_table.upsert(
            combined_df.groupBy(*received_table.keys, "survived").agg(distinct_fits),
            batch_id,
        )
        upsert_totals(
            progress_table,
            batch_id,
            derived_columns,
            _aggregate_progress_counts(upserted_df),
            _aggregate_progress_counts(previous_df),
        )

    process_available_batches(
        merge_batch,
        read_table_stream(spark, data_dir, "fold_scores", files_per_batch),
        output,
    )
    return progress_table.read()


def stream_daily_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each submission's accuracy against the outcome reports of each UTC day.

    Reports are counted by event time, however late they arrive and even if they are later revised. Returns the
    stored ``daily`` table.
    """
    output = JobOutput(spark, "stream_daily_accuracy", output_dir)
    prediction_list = F.collect_list(
        F.struct("submission", F.col("survived").alias("predicted"))
    ).alias("verdicts")
    predictions_df = (
        read_submissions(spark, data_dir).groupBy("passenger_id").agg(prediction_list)
    )
    predictions_table = KeyedTable.of(
        predictions_df, output.path("predictions"), ["passenger_id"]
    )
    reports_table = KeyedTable(
        spark,
        output.path("reports"),
        TABLE_SCHEMAS["outcome_reports"],
        ["report_id"],
        predictions_table.buckets,
    )
    daily_table = KeyedTable(
        spark,
        output.path("daily"),
        DAILY_ACCURACY_SCHEMA,
        ["submission", "report_date"],
    )
    derived_columns = {"accuracy": F.col("correct") / F.col("reports")}
    report_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("reported_at") / SECONDS_PER_DAY).cast("int")
    )

    def merge_batch(reports_df: DataFrame, batch_id: int) -> None:
        # Unlike a streaming ``dropDuplicates``, this deduplicates reports before the shuffle.
        new_reports_df = reports_table.upsert(
            reports_df.distinct().join(
                reports_table.before(batch_id, reports_df),
                reports_table.keys,
                "left_anti",
            ),
            batch_id,
        )
        # Pre-aggregate per passenger to avoid join skew when one passenger has most of the reports.
        counts_df = new_reports_df.groupBy(
            "passenger_id", report_date.alias("report_date"), "survived"
        ).count()
        correct_count = F.when(
            F.col("survived") == F.col("predicted"), F.col("count")
        ).otherwise(0)
        joined_df = (
            predictions_table.find(new_reports_df)
            .select("passenger_id", F.inline("verdicts"))
            .join(counts_df, "passenger_id")
        )
        added_df = joined_df.groupBy(*daily_table.keys).agg(
            F.sum("count").alias("reports"), F.sum(correct_count).alias("correct")
        )
        upsert_totals(daily_table, batch_id, derived_columns, added_df)

    stream_df = read_table_stream(spark, data_dir, "outcome_reports", files_per_batch)
    process_available_batches(
        merge_batch, stream_df.where(F.col("survived").isNotNull()), output
    )
    return daily_table.read()


def _aggregate_ticket_counts(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy("ticket").agg(
        F.count("*").alias("labelled"),
        F.count("report_id").alias("reported"),
        F.sum("survived").alias("survivors"),
    )


def _aggregate_progress_counts(received_df: DataFrame) -> DataFrame:
    mean_probs = {
        model: array_mean(F.col(f"fits.p_{model}")) for model in STORED_MODELS
    }
    unpivoted_df = received_df.select(
        "run_no",
        "survived",
        F.size("fits").alias("scores"),
        unpivot_values("model", "prob", mean_probs),
    )
    return unpivoted_df.groupBy("run_no", "model").agg(
        F.sum("scores").alias("scores"),
        F.count("*").alias("passengers"),
        F.count_if(is_right(F.col("prob"))).alias("correct"),
    )
