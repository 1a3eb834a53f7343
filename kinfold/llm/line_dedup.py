"""Remove boilerplate lines that occur in many documents, such as menus, footers and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinfold.llm.frames import (
    fingerprint,
    text,
    temp_column_name,
    variant,
    with_findings,
)
from kinfold.operators.lookup import lookup
from kinfold.sources.workspace import materialize_with_cleanup, materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_common_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Drop lines from ``text`` that occur in at least ``min_documents`` documents; add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Blank lines are always kept. A null or empty
    text counts as one blank line and is returned as an empty string. Documents are counted by distinct ``doc_id``, so
    duplicate rows count once. Rows with a null id are not counted and keep all their lines.

    The aggregation shuffles only hashes and positions. Each text is shuffled at most once, to join it to the positions
    to drop.
    """
    lines_col = temp_column_name()
    dropped_col = temp_column_name()
    common_lines = materialize_with_cleanup(
        lambda: _find_common_lines(documents, min_documents), "common_lines"
    )
    joined = with_findings(
        documents, common_lines, F.col("position"), dropped_col
    ).withColumn(lines_col, _split_lines())
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    output_cols = {
        "text": F.array_join(
            F.transform(kept_positions, lambda position: F.col(lines_col)[position]),
            "\n",
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.size(dropped_col).cast("bigint"),
    }
    return joined.withColumns(output_cols).drop(lines_col, dropped_col)


def _split_lines() -> Column:
    return F.split(text(), "\n")


def _find_common_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``doc_id``, ``variant`` and ``position`` of every line to drop."""
    docs = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", variant(), _split_lines().alias("lines")
    )
    lines = docs.select(
        "doc_id", "variant", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    line_key = F.translate(stripped, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
    line_hashes = lines.where(stripped != "").select(
        "doc_id", "variant", "position", *fingerprint(line_key)
    )
    line_hashes = materialize(line_hashes, "line_hashes")

    counts = line_hashes.groupBy("high", "low").agg(
        F.count("*").alias("lines"), F.count_distinct("doc_id").alias("ids")
    )
    common_hashes = counts.where(F.col("ids") >= min_documents)
    joined = lookup(
        line_hashes, common_hashes, ["high", "low"], "lines", spread_by="doc_id"
    )
    return joined.where(F.col("ids").isNotNull()).select(
        "doc_id", "variant", "position"
    )
