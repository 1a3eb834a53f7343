"""Test that incremental jobs match the batch result regardless of arrival order, batch size or point of failure."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from kinfold.plans import ingestion, ingestion_sql
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.schemas import TABLE_SCHEMAS
from kinfold.streaming import monitoring, passengers
from tests.helpers import (
    append_rows,
    assert_same_rows,
    find_jobs_with_sql,
    read_table_rows,
    run_sql,
)

# Maps each job to its streaming source table and the last table it writes in a micro-batch.
UPSERTING_STREAMS = {
    "stream_manifest_upsert": ("manifest_lines", "passengers"),
    "stream_ticket_evidence": ("outcome_reports", "evidence"),
    "stream_cv_progress": ("fold_scores", "progress"),
    "stream_daily_accuracy": ("outcome_reports", "daily"),
}


@pytest.fixture(autouse=True)
def several_buckets(monkeypatch):
    monkeypatch.setattr("kinfold.sources.keyed_table.ROWS_PER_BUCKET", 60)


def prepare_stream_batches(source_dir, target_dir, stream_table):
    """Copy the static tables to ``target_dir`` and return the ``stream_table`` rows split into three random batches."""
    append_rows(
        target_dir,
        **{
            name: read_table_rows(source_dir, name)
            for name in TABLE_SCHEMAS
            if name != stream_table
        },
    )
    rows = read_table_rows(source_dir, stream_table)
    random.Random(1).shuffle(rows)
    return [{stream_table: rows[offset::3]} for offset in range(3)]


@pytest.mark.parametrize("name", UPSERTING_STREAMS)
def test_batch_replay_is_idempotent_after_failure_between_write_and_commit(
    spark, odd_dir, tmp_path, out, monkeypatch, name
):
    (job, reference_sql), (stream_table, last_table) = (
        find_jobs_with_sql()[name],
        UPSERTING_STREAMS[name],
    )
    first_batch, second_batch, third_batch = prepare_stream_batches(
        odd_dir, tmp_path, stream_table
    )
    monkeypatch.setattr("kinfold.sources.keyed_table.BATCHES_PER_SNAPSHOT", 2)
    original_upsert = KeyedTable.upsert

    def fail_before_commit(table, df, batch_id):
        result = original_upsert(table, df, batch_id)
        if batch_id == 1 and table.folder.endswith(last_table):
            raise InterruptedError
        return result

    append_rows(tmp_path, **first_batch)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "upsert", fail_before_commit)
        job(spark, append_rows(tmp_path, **second_batch), out, files_per_batch=1)
    assert_same_rows(
        job(spark, append_rows(tmp_path, **third_batch), out, files_per_batch=1),
        run_sql(odd_dir, reference_sql),
    )


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_score_passengers", "test_passengers"),
        ("merge_late_outcomes", "outcome_reports"),
    ],
)
def test_target_table_is_up_to_date_after_every_batch(
    spark, odd_dir, tmp_path, out, name, streamed
):
    job, reference_sql = find_jobs_with_sql()[name]
    for batch in [*prepare_stream_batches(odd_dir, tmp_path, streamed), {}]:
        data_dir = append_rows(tmp_path, **batch)
        assert_same_rows(job(spark, data_dir, out), run_sql(data_dir, reference_sql))


def test_late_arriving_report_does_not_overwrite_newer_report(
    spark, odd_dir, tmp_path, out
):
    reports = sorted(
        read_table_rows(odd_dir, "outcome_reports"),
        key=lambda report: report["reported_at"],
    )
    static_tables = {
        name: read_table_rows(odd_dir, name)
        for name in ("train_passengers", "test_passengers")
    }
    for name, batch in (("newer", reports[100:]), ("older", reports[:100])):
        merged_df = ingestion.merge_late_outcomes(
            spark,
            append_rows(tmp_path / name, outcome_reports=batch, **static_tables),
            out,
        )
    assert_same_rows(merged_df, run_sql(odd_dir, ingestion_sql.MERGE_LATE_OUTCOMES))


def test_invalid_streamed_lines_are_quarantined_once(spark, odd_dir, tmp_path, out):
    for batch in prepare_stream_batches(odd_dir, tmp_path, "manifest_lines"):
        append_rows(tmp_path, **batch)
    passengers.stream_manifest_upsert(spark, str(tmp_path), out, files_per_batch=2)
    quarantine = KeyedTable(
        spark,
        f"{out}/quarantine",
        passengers.QUARANTINE_SCHEMA,
        ["file_name", "line_no"],
    )
    invalid_lines_sql = f"SELECT file_name, line_no, status FROM ({ingestion_sql.INGEST_MANIFEST_CSV}) WHERE status <> 'ok'"
    assert_same_rows(
        quarantine.read().select("file_name", "line_no", "status"),
        run_sql(odd_dir, invalid_lines_sql),
    )


def test_small_batch_reads_and_compacts_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kinfold.sources.keyed_table.ROWS_PER_BUCKET", 1_000)
    monkeypatch.setattr("kinfold.sources.keyed_table.BATCHES_PER_SNAPSHOT", 2)
    table = KeyedTable.of(
        spark.range(30_000).selectExpr("id", "0 AS value"), str(tmp_path), ["id"]
    )
    keys_df = spark.range(7, 9).selectExpr("CAST(id AS int)")
    for batch_id in range(3):
        matched_df = table.before(batch_id, keys_df)
        assert spark.read.parquet(*matched_df.inputFiles()).count() < 2_200
        table.upsert(matched_df.selectExpr("id", "value + 1 AS value"), batch_id)
    assert len(list(tmp_path.glob("snapshots/batch=1/bucket=*"))) == 2

    reopened = KeyedTable(spark, str(tmp_path), table.schema, ["id"])
    assert dict(reopened.read().collect()) == dict.fromkeys(range(30_000), 0) | {
        7: 3,
        8: 3,
    }
    required_files = (
        reopened.read().inputFiles() + reopened.before(2, keys_df).inputFiles()
    )
    assert len(reopened.superseded()) == 6
    assert not any(
        f"{directory}/" in file
        for directory in reopened.superseded()
        for file in required_files
    )


def test_state_contains_only_train_passenger_scores(spark, odd_dir, out):
    monitoring.stream_cv_progress(spark, odd_dir, out)
    state_df = KeyedTable(
        spark,
        f"{out}/received",
        monitoring.RECEIVED_SCORES_SCHEMA,
        ["passenger_id", "run_no"],
    ).read()
    reference_sql = "SELECT DISTINCT passenger_id, run_no FROM fold_scores JOIN train_passengers USING (passenger_id)"
    assert_same_rows(
        state_df.select("passenger_id", "run_no"), run_sql(odd_dir, reference_sql)
    )


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.initialize(spark.createDataFrame([(1, "old"), (2, "old")], schema))
    table.upsert(spark.createDataFrame([(2, None), (3, "new")], schema), 0)
    table.upsert(spark.createDataFrame([(1, "lost")], schema), 1)
    (tmp_path / "changes/batch=1/_SUCCESS").unlink()
    assert dict(table.read().collect()) == {1: "old", 2: None, 3: "new"}
    assert table.next_batch() == 1
