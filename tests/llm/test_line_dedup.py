"""Tests that common lines are removed from every document and all other lines are preserved in order."""

from collections import Counter, defaultdict

import pytest

from kinfold.llm.line_dedup import drop_common_lines
from tests.llm.corpus import ascii_lower, assert_extra_columns_preserved, table

ROWS = [
    *[
        (doc_id, f"own {doc_id}\n\t Footer \r\n\nÉté\nfooter")
        for doc_id in range(1_200)
    ],
    *[
        (doc_id, "nine times\n  \nnine times\n\xa0footer")
        for doc_id in range(2_000, 2_009)
    ],
    *[
        (doc_id, "TEN TIMES" if doc_id % 2 else "ten times\n")
        for doc_id in range(3_000, 3_010)
    ],
    *[(4_000, "one document\nfooter")] * 12,
    (4_001, "footer\nsame id"),
    (4_001, "same id\nété"),
    (4_002, "\n".join(f"footer\nline {i}" for i in range(40_000))),
    (4_003, None),
    (4_004, ""),
    (None, "footer\nnine times"),
]


def brute_force_dedup(rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    results = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            doc_ids_by_line[normalise(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id is None
            or not normalise(line)
            or len(doc_ids_by_line[normalise(line)]) < 10
        ]
        results[
            doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)
        ] += 1
    return results


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force(spark):
    actual = drop_common_lines(
        table(spark, ROWS).selectExpr("*", "'old' AS n_lines")
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual
    ) == brute_force_dedup(ROWS)
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_empty_result(spark):
    assert drop_common_lines(table(spark, [])).isEmpty()
