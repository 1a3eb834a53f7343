"""Jobs that run each operator on a full table and return a compact report for comparison across runs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.chat_rotation import rotate_perspectives
from kinfold.llm.decontamination import find_leaks
from kinfold.llm.embedding_dedup import find_near_duplicate_vectors
from kinfold.llm.language_id import fit_language_model, identify_languages
from kinfold.llm.line_dedup import drop_common_lines
from kinfold.llm.near_dedup import find_near_duplicate_groups
from kinfold.llm.packing import bucket_pieces, split_into_pieces
from kinfold.llm.secret_scan import (
    RANDOM,
    RULES,
    find_secrets,
    fit_secret_model,
    label_tokens,
)
from kinfold.llm.substring_dedup import remove_repeated_windows
from kinfold.llm.tables import is_held_out, read_corpus_table
from kinfold.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_NAME = "byte_bpe_50k.json"
TOXIC_SCORE = 0.3


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Split all documents into training sequences whose lengths are powers of two up to 2048.

    Returns one row per sequence, with a checksum of its token ids. The tokenizer defaults to ``byte_bpe_50k.json`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    return build_sequence_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file
    )


def build_sequence_manifest(
    documents: DataFrame, tokenizer_file: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each piece's location and ``ids_crc32``. ``token_ids`` is shuffled and returned only if ``with_ids``."""
    pieces = split_into_pieces(
        documents,
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
    )
    token_cols = ["token_ids"] if with_ids else []
    base_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    sequences = bucket_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
            *base_cols, *token_cols
        )
    )
    return sequences.select(
        *base_cols,
        "sequence_id",
        F.lit(0).cast("bigint").alias("offset"),
        "bucket",
        *token_cols,
    )


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word window that occurred earlier in the corpus.

    Returns one row per document with its word count, the number of words removed and the SHA-256 of the remaining text.
    """
    cleaned = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def flag_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a weakly supervised classifier.

    Returns one row per document. Both the texts and the labels of the 25% held-out split are excluded from training.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_toxicity_model(
        documents.where(~is_held_out()), labels.where(~is_held_out())
    )
    scored = score_toxicity(documents, model)
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for credentials in known formats and for other random-looking strings.

    Returns one row per document with counts by kind, all spans as ``kind:start:end`` and the SHA-256 of the spans that
    match a known format.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_secrets(documents, fit_secret_model(label_tokens(documents)))
    rule_matches = F.filter("secrets", lambda span: span.kind != RANDOM)
    return scanned.select(
        "doc_id",
        *map(_count_secrets, RULES),
        F.sha2(_format_records(rule_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_records(F.col("secrets"), "kind", "start", "end").alias("spans"),
        _count_secrets(RANDOM),
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors into connected components, linking pairs with a cosine similarity of at least 0.9.

    Returns one row per vector with its link count, its component and whether to keep it.
    """
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from the perspective of each of its participants.

    Returns one row per conversation, part and participant, with the text and its loss spans as ``start:end``.
    """
    rendered = rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return rendered.withColumn(
        "loss_spans", _format_records(F.col("loss_spans"), "start", "end")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document.

    Returns one row per document with a score and an ambiguity flag. The 25% held-out split is excluded from training.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~is_held_out()))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents.

    Returns one row per document with its line count, the number of lines dropped and the SHA-256 of the remaining text.
    """
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75.

    Returns one row per document with its shingle count, its component and whether to keep it.
    """
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or with minor edits.

    Returns one row per document with a contamination flag, the number of matched benchmark items and each match as
    ``item_id:start:end:edits``.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))
    leaks = _format_records(F.col("leaks"), "item_id", "start", "end", "edits")
    return scanned.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        leaks.alias("leaks"),
    )


def _count_secrets(kind: str) -> Column:
    return (
        F.size(F.filter("secrets", lambda span: span.kind == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def _format_records(records: Column, *fields: str) -> Column:
    def format_record(record: Column) -> Column:
        return F.array_join(
            F.array(*[record[field].cast("string") for field in fields]), ":", ""
        )

    return F.array_join(F.transform(records, format_record), ",")
