"""Jobs that ingest raw files and late-arriving reports into clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.traits import is_train
from kinfold.functions.utf16 import try_decode_utf16
from kinfold.operators.versions import (
    REPORT_ORDER,
    get_latest_outcomes,
    filter_newer_records,
)
from kinfold.session import run_concurrently
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.manifests import parse_manifest_lines
from kinfold.sources.outputs import JobOutput
from kinfold.sources.schemas import PASSENGER_FIELDS, TABLE_SCHEMAS
from kinfold.sources.tables import read_passengers, read_table
from kinfold.sources.workspace import materialize

LABELLED_PASSENGERS_SCHEMA = f"{TABLE_SCHEMAS['train_passengers']}, label_source string, report_id bigint, reported_at timestamp"
# Matches a log line reporting a model's accuracy on one fold.
SCORE_LINE_PATTERN = r"\Asplit [0-9]+: ([A-Za-z0-9_]+) hit rate ([0-9]\.[0-9]+)\z"


def ingest_manifest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw CSV lines, write valid records partitioned by split and quarantine invalid ones.

    Returns one row per record line, with ``status`` set to 'ok' or the first failed check. Redelivered lines
    are deduplicated. Writes the ``passengers`` and ``quarantine`` tables.
    """
    lines = read_table(spark, data_dir, "manifest_lines").distinct()
    records = materialize(parse_manifest_lines(lines), "records")
    is_valid = F.col("status") == "ok"

    output = JobOutput(spark, "ingest_manifest_csv", output_dir)
    valid_df = output.write_table(
        "passengers", records.where(is_valid).drop("raw_line"), partition_by=["split"]
    )
    quarantined_df = output.write_table(
        "quarantine", records.where(~is_valid).drop(*PASSENGER_FIELDS)
    )
    combined_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select(
        "file_name", "line_no", "split", "status", *PASSENGER_FIELDS
    )


def transcode_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert UTF-16 logs to UTF-8 JSON lines under ``logs/ok=true``; list undecodable files under ``ok=false``.

    Each line holds an entire log and its file name, which avoids writing one small file per log.
    """
    files = read_table(spark, data_dir, "log_files")
    logs = files.withColumn("log_text", try_decode_utf16(F.col("payload"))).select(
        "file_name",
        F.col("log_text").isNotNull().alias("ok"),
        "log_text",
        F.octet_length("log_text").cast("bigint").alias("utf8_bytes"),
    )
    path = JobOutput(spark, "transcode_logs", output_dir).path("logs")
    logs.write.partitionBy("ok").json(path, mode="overwrite")
    return (
        spark.read.schema(logs.schema).json(path, mode="FAILFAST").select(*logs.columns)
    )


def extract_log_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode UTF-16 logs to plain text, and aggregate fold accuracies per log and model.

    Logs are concatenated as UTF-8 text under ``logs``, each with a ``==> name <==`` header, which avoids writing
    one small file per log. Undecodable files are listed in ``unreadable``. Writes and returns the ``metrics`` table.
    """
    files = read_table(spark, data_dir, "log_files")
    logs = materialize(
        files.select("file_name", try_decode_utf16(F.col("payload")).alias("text")),
        "logs",
    )
    lines = logs.select("file_name", F.explode(F.split("text", r"\r?\n")).alias("line"))
    model, accuracy = (
        F.regexp_extract("line", SCORE_LINE_PATTERN, group) for group in (1, 2)
    )
    agg_funcs = {"mean_accuracy": F.avg, "min_accuracy": F.min, "max_accuracy": F.max}
    metrics = (
        lines.where(F.col("line").rlike(SCORE_LINE_PATTERN))
        .groupBy("file_name", model.alias("model"))
        .agg(
            F.count("*").alias("scores"),
            *[
                func(accuracy.cast("double")).alias(name)
                for name, func in agg_funcs.items()
            ],
        )
    )

    output = JobOutput(spark, "extract_log_metrics", output_dir)
    logs_with_headers = logs.dropna(subset="text").select(
        F.concat(F.lit("==> "), "file_name", F.lit(" <==\n"), "text")
    )
    stored_metrics, *_ = run_concurrently(
        spark,
        lambda: output.write_table("metrics", metrics),
        lambda: logs_with_headers.write.mode("overwrite").text(output.path("logs")),
        lambda: output.write_csv(
            "unreadable", logs.where(F.col("text").isNull()).select("file_name")
        ),
    )
    return stored_metrics


def merge_late_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert labels from late-arriving outcome reports into a table of all passengers.

    Rerunning with the same ``output_dir`` incrementally merges the reports currently in ``data_dir``. Only
    test passengers are relabelled, and only by a report newer than the one their label came from.
    """
    table_path = JobOutput(spark, "merge_late_outcomes", output_dir).path("passengers")
    table = KeyedTable(spark, table_path, LABELLED_PASSENGERS_SCHEMA, ["passenger_id"])
    label_source = F.when(is_train(), "train").otherwise("none").alias("label_source")
    table.initialize(
        read_passengers(spark, data_dir).select(*PASSENGER_FIELDS, label_source)
    )

    batch = table.next_batch()
    latest_reports = get_latest_outcomes(read_table(spark, data_dir, "outcome_reports"))
    newer_reports = filter_newer_records(
        latest_reports, table.before(batch, latest_reports), table.keys, REPORT_ORDER
    )
    unchanged_cols = [
        f"stored.{name}"
        for name in PASSENGER_FIELDS
        if name not in latest_reports.columns
    ]
    updates_df = newer_reports.where(F.col("stored.label_source") != "train").select(
        *latest_reports.columns, *unchanged_cols, F.lit("report").alias("label_source")
    )
    table.upsert(updates_df, batch)
    leading_cols = ("passenger_id", "survived", "label_source", "report_id")
    return table.read().select(*dict.fromkeys((*leading_cols, *PASSENGER_FIELDS)))
