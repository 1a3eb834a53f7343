"""Tests that each pipeline stage applies its filter and clean documents stay intact. All texts are synthetic."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kinfold.llm.tables import DOCUMENT_COLUMNS
from kinfold.sources.workspace import materialize
from tests.llm.corpus import random_words, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "abc def ghi"


def write_tables(spark, data_dir, documents, benchmark_items):
    table(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    alphabets = {"aa": "abcdefghi", "zz": "rstuvwxyz"}
    languages = {doc_id: "aa" if doc_id < 30 else "zz" for doc_id in range(50)}
    clean_texts = {
        doc_id: " ".join(random_words(rng, 200, alphabets[lang]))
        for doc_id, lang in languages.items()
    }
    clean_texts[49] = " ".join(random_words(rng, 30_000, alphabets["zz"]))
    benchmark_item = " ".join(random_words(rng, 40, alphabets["aa"]))
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\n{FOOTER}" for doc_id in range(12)
    }
    texts |= {
        60: None,
        61: "",
        62: "1 2 3",
        63: FOOTER,
        64: clean_texts[1],
        65: clean_texts[2] + " abc",
        66: f"abc {benchmark_item}",
    }
    rows = [
        (doc_id, text, languages.get(doc_id), None, None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*rows, rows[-2], (None, None, None, None, None)],
        [(1, benchmark_item)],
    )

    documents_df, remaining_ids = spark.read.parquet(
        f"{data_dir}/documents.parquet"
    ), set(texts)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [{60, 61, 62}, {63}, {64, 65}, {66}], strict=True
    ):
        documents_df, remaining_ids = (
            materialize(stage(spark, documents_df, data_dir), name),
            remaining_ids - dropped_ids,
        )
        assert (
            tuple(documents_df.columns) == DOCUMENT_COLUMNS
            and {row.doc_id for row in documents_df.collect()} == remaining_ids
        )
    assert all(
        row.text == clean_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in documents_df.collect()
    )

    token_ids_by_doc = (
        pack_stage(spark, documents_df, data_dir)
        .toPandas()
        .sort_values("start")
        .groupby("doc_id")
        .token_ids.agg(b"".join)
    )
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1])
        for doc_id, ids in token_ids_by_doc.items()
    } == clean_texts


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], set()), ([(n, "a b", None, None, None) for n in (7, 8)], {7})],
)
def test_runs_end_to_end_on_empty_and_minimal_input(spark, tmp_path, rows, kept):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, []))
    assert {row.doc_id for row in result_df.collect()} == kept
