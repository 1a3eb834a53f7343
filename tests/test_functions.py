"""Tests for column expressions on hand-picked values. The names and corrupt text samples are synthetic."""

import pytest
from pyspark.sql import functions as F

from kinfold.functions import protected, text
from kinfold.functions.utf16 import try_decode_utf16


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(
        zip(values, [row[0] for row in df.select(function(F.col("value"))).collect()])
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.surname, {"Ärd, Mr. A": "Ärd", "\t van Ek\u00a0, Dr": "van Ek"}),
        (text.surname, {", Mr. A": "", " No Comma ": "No Comma"}),
        (
            text.title,
            {"A, the Countess. B": "the Countess", "A,Mr, B.": "Mr", "A, \tMs ": "Ms"},
        ),
        (text.title, {"A. B": "", "A,,B": ""}),
        (text.deck, {"B5 C7": "B", "T": "U", None: "U", "é1": "é", "t": "t"}),
        (
            text.ticket_prefix,
            {
                "a/5. 21": "A5",
                "21": "NONE",
                " 21 ": "NONE",
                "./\t3": "",
                " öb  2 3": "ÖB",
            },
        ),
    ],
)
def test_extracts_fields_from_free_text(spark, function, expected):
    assert apply_column_function(spark, function, list(expected)) == expected


def test_long_names_are_not_truncated(spark):
    surname = "Ab " * 40_000 + "c"
    assert list(
        apply_column_function(spark, text.surname, [f" {surname} , Mr. D"]).values()
    ) == [surname]


def test_title_synonyms_require_exact_case_sensitive_match(spark):
    expected = {
        "Mlle": "Miss",
        "mlle": "mlle",
        "Dona": "Royalty",
        "Donal": "Donal",
        "Rev": "Officer",
        "": "",
    }
    assert (
        apply_column_function(
            spark,
            lambda title: text.normalize_synonyms(title, text.TITLE_GROUPS),
            list(expected),
        )
        == expected
    )


def test_protected_definitions_differ_on_edge_cases(spark):
    expected = {
        ("A, Master. B", "male", None): {
            "by_title",
            "by_name",
            "by_title_or_age",
            "by_pattern_or_age",
        },
        ("Masters, Mr. B", "male", 14.0): {"by_name", "by_pattern_or_age"},
        ("A, Mr. Master", "male", None): {"by_name"},
        ("A, Mr. B", "male", 13.9): {"by_age", "by_title_or_age", "by_pattern_or_age"},
        ("A, Mrs. B", "Female", None): set(),
    }
    df = spark.createDataFrame(
        list(expected), "full_name string, sex string, age double"
    )
    flags = [
        definition().alias(definition.__name__)
        for definition in protected.PROTECTED_DEFINITIONS
    ]
    actual = (
        df.withColumn("title", text.title(F.col("full_name"))).select(*flags).collect()
    )
    assert [
        {name for name, flag in row.asDict().items() if flag is not False}
        for row in actual
    ] == [*expected.values()]


def test_try_decode_utf16_returns_full_text_or_null(spark):
    log = "\ufeff fold ä \U0001f6a2\r\n\x00\ufffe" * 20_000
    expected = {
        b"\xff\xfe" + log.encode("utf-16-le"): log,
        b"\xfe\xff" + log.encode("utf-16-be"): log,
        b"\xff\xfe": "",
        b"": None,
        None: None,
        b"a\x00": None,
        b"\xff\xfea": None,
        b"\xff\xfe\x00\xd8": None,
        b"\xfe\xff\xdc\x00\xd8\x00": None,
    }
    assert (
        apply_column_function(spark, try_decode_utf16, list(expected), "binary")
        == expected
    )
