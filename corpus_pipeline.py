"""Training corpus pipeline: language filtering, line and document deduplication, decontamination and sequence packing.

Each stage takes a SparkSession, the output of the previous stage and the table directory. All stages except the last
return only the columns of ``documents``. Every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.decontamination import find_leaks
from kinfold.llm.jobs import build_sequence_manifest
from kinfold.llm.language_id import fit_language_model, identify_languages
from kinfold.llm.line_dedup import drop_common_lines
from kinfold.llm.near_dedup import drop_near_duplicates
from kinfold.llm.tables import (
    DOCUMENT_COLUMNS,
    is_held_out,
    read_corpus_table,
    configure_batch_sizes,
)
from kinfold.sources.workspace import materialize_with_cleanup, release


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has an ambiguous language. ``lang`` may be null."""
    configure_batch_sizes(spark)
    identified_df = identify_languages(
        docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs.where(~is_held_out()))
    )
    return identified_df.where(~F.col("rejected")).select(*DOCUMENT_COLUMNS)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and drop documents with no lines left. Null text becomes empty."""
    configure_batch_sizes(spark)
    stripped_df = drop_common_lines(docs).where(F.col("n_dropped") < F.col("n_lines"))
    return stripped_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Rows with no ID or no words are retained."""
    configure_batch_sizes(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are retained."""
    flagged_df = find_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its ``token_ids``. Null or empty text yields only the EOS token."""
    configure_batch_sizes(spark)
    return build_sequence_manifest(docs, with_ids=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_common_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet and released once the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        docs, previous_docs = (
            materialize_with_cleanup(partial(stage, spark, docs, sf_dir), stage_name),
            docs,
        )
        release(previous_docs)
    return docs
