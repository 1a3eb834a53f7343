"""Strict parsing and validation of raw passenger CSV lines.

Spark's CSV reader accepts an unclosed quote, ``+7`` or ``1e3`` and does not report why it rejects a line, so
fields are split and validated with column expressions instead. These work on batch and streaming DataFrames.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.sources.schemas import PASSENGER_FIELDS

OPTIONAL_FIELDS = ("age", "fare", "cabin", "embarked")

# Possessive quantifiers prevent backtracking, so matching stays linear and long fields cannot overflow the stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_NUMERIC_FIELDS = {
    name: dtype for name, dtype in PASSENGER_FIELDS.items() if dtype != "string"
}


def parse_manifest_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line into a row with ``split``, ``status`` and the passenger fields.

    ``status`` is the first failed check: 'shape' (bad quoting or field count), 'type' (not a valid number
    of the field's type) or 'value' (missing or out of range). The passenger fields are null unless it is 'ok'.
    """
    is_labelled = F.col("file_name").startswith("train")
    line = F.concat(F.lit(","), "raw_line")
    fields = F.regexp_extract_all(line, F.lit(f",({_FIELD_PATTERN})"), 1)
    label_position = list(PASSENGER_FIELDS).index("survived") + 1
    records_df = lines.where(
        (F.col("line_no") != 1) & (F.col("raw_line") != "")
    ).withColumns(
        {
            "split": F.when(is_labelled, "train").otherwise("test"),
            "well_quoted": line.rlike(rf"\A(?:,(?:{_FIELD_PATTERN}))++\z"),
            "fields": F.when(is_labelled, fields).otherwise(
                F.array_insert(fields, label_position, F.lit(""))
            ),
        }
    )
    unquoted_df = records_df.withColumns(
        {
            name: _unquote(F.get("fields", position))
            for position, name in enumerate(PASSENGER_FIELDS)
        }
    )
    numeric_cols = {
        f"{name}_value": F.col(name).try_cast(dtype)
        for name, dtype in _NUMERIC_FIELDS.items()
    }
    status = (
        F.when(
            ~F.col("well_quoted") | (F.size("fields") != len(PASSENGER_FIELDS)), "shape"
        )
        .when(_has_invalid_type(), "type")
        .when(_has_invalid_value(is_labelled), "value")
        .otherwise("ok")
    )
    typed_cols = [
        F.when(F.col("status") == "ok", _get_typed_column(name)).alias(name)
        for name in PASSENGER_FIELDS
    ]
    validated_df = unquoted_df.withColumns(numeric_cols).withColumn("status", status)
    return validated_df.select(*lines.columns, "split", "status", *typed_cols)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def _get_typed_column(name: str) -> Column:
    return F.col(f"{name}_value" if name in _NUMERIC_FIELDS else name)


def _has_invalid_type() -> Column:
    def is_valid_number(name: str, dtype: str) -> Column:
        if dtype == "double":
            return F.col(name).rlike(_DECIMAL_PATTERN) & (
                F.abs(_get_typed_column(name)) < float("inf")
            )
        return F.col(name).rlike(_INTEGER_PATTERN) & _get_typed_column(name).isNotNull()

    violations = [
        F.col(name).isNotNull() & ~is_valid_number(name, dtype)
        for name, dtype in _NUMERIC_FIELDS.items()
    ]
    return reduce(operator.or_, violations)


def _has_invalid_value(is_labelled: Column) -> Column:
    required_fields = [
        name for name in PASSENGER_FIELDS if name not in (*OPTIONAL_FIELDS, "survived")
    ]
    violations = [
        *[F.col(name).isNull() for name in required_fields],
        *[_get_typed_column(name) < 0 for name in _NUMERIC_FIELDS],
        ~_get_typed_column("pclass").between(1, 3),
        is_labelled
        & (F.col("survived").isNull() | (_get_typed_column("survived") > 1)),
    ]
    return reduce(operator.or_, violations)
