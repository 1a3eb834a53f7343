"""Test parsing of score lines from UTF-16 logs. All logs, including the corrupt ones, are synthetic."""

from pathlib import Path

from kinfold.plans.ingestion import extract_log_metrics
from tests.helpers import append_rows, read_csv

VALID_SCORE_LINES = [
    *["split 1: a_1 hit rate 0.5"] * 2,
    "split 12: a_1 hit rate 2.0",
    "split 0: B hit rate 0.25",
]
MALFORMED_SCORE_LINES = [
    " split 1: c hit rate 0.5",
    "split 1: c hit rate 0.5\r\r",
    "Split 1: c hit rate 0.5",
    "split \u0661: c hit rate 0.5",
    "split 1: é hit rate 0.5",
    "split 1: c hit rate 10.5",
    "split 1: c hit rate 1.",
    'é "😀" \\',
]


def test_decodes_logs_and_aggregates_metrics_per_model(spark, tmp_path, out):
    log_texts = {
        "little.log": "\r\n".join(MALFORMED_SCORE_LINES + VALID_SCORE_LINES),
        "big.log": "\n".join(VALID_SCORE_LINES[::-1] + MALFORMED_SCORE_LINES),
    }
    logs = [
        ("little.log", log_texts["little.log"].encode("utf-16")),
        ("blank.log", "".encode("utf-16")),
    ]
    logs += [("big.log", f"\ufeff{log_texts['big.log']}".encode("utf-16-be"))]
    logs += [("cut.log", logs[0][1][:-1]), ("none.log", None)]
    metrics_df = extract_log_metrics(spark, append_rows(tmp_path, log_files=logs), out)

    expected_per_log = [("B", 1, 0.25, 0.25, 0.25), ("a_1", 3, 1.0, 0.5, 2.0)]
    assert sorted(metrics_df.collect()) == [
        (name, *row) for name in sorted(log_texts) for row in expected_per_log
    ]
    output_text = b"".join(
        part_file.read_bytes() for part_file in Path(out, "logs").glob("part-*")
    ).decode()
    assert all(
        f"==> {name} <==\n{text}\n" in output_text
        for name, text in (log_texts | {"blank.log": ""}).items()
    )
    assert set(read_csv(f"{out}/unreadable").file_name) == {"cut.log", "none.log"}
