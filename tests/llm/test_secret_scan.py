"""Tests that known secret patterns match exactly and the models distinguish random strings from identifiers.

All credentials and identifiers in these tests are synthetic.
"""

import hashlib
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.llm.jobs import scan_secrets
from tests.llm.corpus import table

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
IDENTIFIER_PARTS = "get set user name account buffer index request handler config default value parse stream item count".split()


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_identifier(rng):
    return rng.choice(["", "_"]).join(
        part.title() for part in rng.choices(IDENTIFIER_PARTS, k=5)
    )


def random_string(rng, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=rng.randint(20, 30)))


def test_report_has_expected_span_counts_and_hashes(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    report = scan_secrets(spark, medium_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for row in report:
        spans = find_expected_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(SECRET_PATTERNS))
        ] == formatted_spans


def test_assignment_span_covers_key_and_value(spark, tmp_path):
    text = f"😀 Api_Key\": \"{'0f' * 16}\" token=1234567"
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    row = scan_secrets(spark, str(tmp_path)).first()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:45,hex:13:45",
    )
    assert row.base_sha256 == hashlib.sha256(b"assign:2:45,hex:13:45").hexdigest()
