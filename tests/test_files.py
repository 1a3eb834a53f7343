"""Tests for job inputs and outputs. The passengers, malformed lines and corrupt logs are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kinfold.plans import features, groups, ingestion, submissions
from kinfold.sources.outputs import JobOutput
from kinfold.sources.workspace import materialize, get_checkpoint_dir
from tests.helpers import (
    append_rows,
    collect_by_id,
    make_passenger,
    read_csv,
    read_report,
)

LINE_STATUS = {
    '1,1,3,"Ek, Mr. ""Bo""",male,,0,0, A 5,7.25,,': "ok",
    '1,1,3,"Ek, Mr. Bo,male,,0,0,A,7.25,,S': "shape",
    "1,1,3,Ek,male,,0,0,A,7.25,,S,extra": "shape",
    "x,1,3,Ek": "shape",
    "1,1,3,Ek,male,1e1,0,0,A,7.25,,S": "type",
    "+1,1,3,Ek,male,,0,0,A,7.25,,S": "type",
    "1,1,3,Ek,male,,2147483648,0,A,7.25,,S": "type",
    "1,1,9,Ek,male,,0,0,A,NaN,,S": "type",
    "1,2,3,Ek,male,,0,0,A,7.25,,S": "value",
    "1,1,0,Ek,male,,0,0,A,7.25,,S": "value",
    '1,1,3,"",male,,0,0,A,7.25,,S': "value",
    "1,1,3,Ek,male,-0.5,0,0,A,7.25,,S": "value",
}


def test_ingestion_validates_every_line_and_is_idempotent(spark, tmp_path, out):
    raw_lines = ["header", *LINE_STATUS, "", None]
    exported_at = datetime(2024, 1, 1, tzinfo=UTC)
    lines = [
        ("train_1", line_no, exported_at, line)
        for line_no, line in enumerate(raw_lines, start=1)
    ]
    for _ in range(2):
        result_df = ingestion.ingest_manifest_csv(
            spark, append_rows(tmp_path, manifest_lines=lines), out
        )
    records = result_df.orderBy("line_no").collect()
    assert [record.status for record in records] == list(LINE_STATUS.values())
    assert records[0][4:] == (
        1,
        1,
        3,
        'Ek, Mr. "Bo"',
        "male",
        None,
        0,
        0,
        " A 5",
        7.25,
        None,
        None,
    )
    quarantine_df = (
        spark.read.parquet(f"{out}/quarantine")
        .orderBy("line_no")
        .select("raw_line", "status")
    )
    assert quarantine_df.collect() == list(LINE_STATUS.items())[1:]


def test_transcode_logs_writes_utf8_and_flags_corrupt_files(spark, tmp_path, out):
    log = ' fold "ä" \U0001f6a2\r\n\u2028\x00' * 10_000
    payloads = {
        "a/1.log": log.encode("utf-16"),
        "2.log": b"\xfe\xff",
        "3.log": b"\xff\xfe\x00\xd8",
        "4.log": None,
    }
    result_df = ingestion.transcode_logs(
        spark, append_rows(tmp_path, log_files=payloads.items()), out
    )
    assert sorted(result_df.collect()) == [
        ("2.log", True, "", 0),
        ("3.log", False, None, None),
        ("4.log", False, None, None),
        ("a/1.log", True, log, len(log.encode())),
    ]
    output_lines = [
        line
        for part in Path(out).glob("logs/ok=true/part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert {json.loads(line)["log_text"] for line in output_lines} == {"", log}


def test_reads_passenger_csv_regardless_of_header_names(spark, tmp_path):
    (tmp_path / "train_passengers.csv").write_text(
        'A,B,C,D,E,F,G,H,I,J,K,L\n1,1,3,"Ek, Mr. A",male,,0,0,X,7,,S\n'
    )
    (tmp_path / "test_passengers.csv").write_text(
        'A,C,D,E,F,G,H,I,J,K,L\n2,3,"O, Mr. ""B""",male,4,0,0,X,7,,\n'
    )
    assert collect_by_id(
        groups.group_survival(spark, str(tmp_path)), "group_survival"
    ) == {1: 0.5, 2: 1.0}


def test_export_overwrites_previous_output_and_preserves_unrelated_files(
    spark, odd_dir, tmp_path, out
):
    submissions.export_submissions(spark, odd_dir, out)
    Path(out, "notes.txt").write_text("kept")
    new_data_dir = append_rows(
        tmp_path,
        test_passengers=[make_passenger(1)],
        submissions=[(1, "007", 1), (2, "007", 0)],
    )
    assert submissions.export_submissions(spark, new_data_dir, out).collect() == [
        ("007", 1, 0, 1, 1.0, 1, 0)
    ]
    (partition_dir,) = Path(out).glob("submissions/submission=*")
    assert read_csv(partition_dir).to_dict("records") == [
        {"passenger_id": 1, "survived": 1}
    ]
    assert Path(out, "notes.txt").read_text() == "kept"


def test_feature_tables_are_partitioned_by_split(spark, odd_dir, out):
    features.features_core(spark, odd_dir, out)
    assert [
        spark.read.parquet(f"{out}/features/split={split}").count()
        for split in ("train", "test")
    ] == [240, 120]


def test_report_preserves_section_order_and_lists_all_rows(spark, out, as_if_large):
    df = (
        spark.range(500)
        .repartition(7)
        .withColumn("name", F.when(F.col("id") > 0, "Ärd"))
    )
    JobOutput(spark, "report", out).write_report(
        first_part={"total": 500}, row=df, last={"done": True}
    )
    expected_lines = [f"row: id={i}, name={'Ärd' if i else 'null'}" for i in range(500)]
    assert read_report(out) == [
        "first part: total=500",
        *expected_lines,
        "last: done=true",
    ]


def test_comparison_report_lists_total_and_each_differing_passenger(
    spark, odd_dir, out
):
    diff_count = submissions.compare_two_submissions(spark, odd_dir, out).count()
    summary_line, *detail_lines = read_report(out)
    assert summary_line.startswith(f"differences: total={diff_count},")
    assert len(detail_lines) == diff_count > 0


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        materialized_df = materialize(spark.range(3), "numbers")
    finally:
        spark.conf.unset("spark.checkpoint.dir")
        spark.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
