"""Test that streamed lines are upserted into the passenger table without rescanning it. All data is synthetic."""

from collections import Counter
from datetime import UTC, datetime

import pytest

from kinfold.sources.keyed_table import KeyedTable
from kinfold.streaming.passengers import (
    CURRENT_PASSENGERS_SCHEMA,
    stream_manifest_upsert,
)
from tests.helpers import append_rows, collect_by_id, make_passenger


def lines(day, *passenger_ids):
    """Build the lines of a manifest exported on ``day``, giving each passenger a ticket named after that day."""
    exported_at = datetime(2024, 1, day, tzinfo=UTC)
    csv_lines = [
        *[
            f"{passenger_id},3,Name,male,,0,0,D{day},,,"
            for passenger_id in passenger_ids
        ],
        None,
        "",
    ]
    return [
        (f"test_{day}.csv", line_no, exported_at, text)
        for line_no, text in enumerate(csv_lines, 2)
    ]


def test_batches_skip_initial_snapshot_and_result_scans_each_source_once(
    spark, tmp_path, out, as_if_large, monkeypatch, capsys
):
    input_files = []
    original_upsert = KeyedTable.upsert

    def spy_upsert(table, df, batch_id):
        input_files.extend(df.inputFiles())
        return original_upsert(table, df, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    append_rows(
        tmp_path,
        train_passengers=[make_passenger(1)],
        test_passengers=[make_passenger(2)],
        manifest_lines=lines(1, 1),
    )
    result_df = stream_manifest_upsert(
        spark,
        append_rows(tmp_path, manifest_lines=lines(2, 1, 3)),
        out,
        files_per_batch=1,
    )
    assert any("/changes/batch=0/" in file for file in input_files)
    assert not any("/snapshots/" in file for file in input_files)
    result_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert collect_by_id(result_df, "origin") == {
        1: "replaced",
        2: "kept",
        3: "inserted",
    }


def test_small_change_set_is_merged_without_shuffling_the_table(
    spark, tmp_path, out, capsys
):
    append_rows(
        tmp_path,
        train_passengers=[make_passenger(1)],
        test_passengers=[make_passenger(2)],
        manifest_lines=lines(1, 1),
    )
    stream_manifest_upsert(spark, str(tmp_path), out).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_origin_of_null_and_duplicate_ids_is_preserved_after_late_data_and_compaction(
    spark, tmp_path, out, configure, monkeypatch, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr("kinfold.sources.keyed_table.BATCHES_PER_SNAPSHOT", 2)
    initial_rows = [
        make_passenger(passenger_id, ticket="S")
        for passenger_id in (None, None, 1, 1, 2, 2, 3, 3, 4)
    ]
    append_rows(tmp_path, train_passengers=initial_rows, test_passengers=[])
    for batch in (lines(3, 1, 5), lines(1, 1, 4, 6), lines(2, 1, 2, 4, 5, 6, 6, 7, "")):
        result_df = stream_manifest_upsert(
            spark, append_rows(tmp_path, manifest_lines=batch), out
        )
    stored_df = KeyedTable(
        spark, f"{out}/passengers", CURRENT_PASSENGERS_SCHEMA, ["passenger_id"]
    ).read()
    for df in (result_df, stored_df):
        assert Counter(
            map(tuple, df.select("passenger_id", "origin", "ticket", "age").collect())
        ) == {
            (None, "kept", "S", 30.0): 2,
            (1, "replaced", "D3", None): 1,
            (2, "replaced", "D2", None): 1,
            (3, "kept", "S", 30.0): 2,
            (4, "replaced", "D2", None): 1,
            (5, "inserted", "D3", None): 1,
            (6, "inserted", "D2", None): 1,
            (7, "inserted", "D2", None): 1,
        }
