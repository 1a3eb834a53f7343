"""End-to-end job tests, checked against reference SQL where possible and by held-out accuracy otherwise."""

import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

from kinfold.cli import get_module_jobs, main
from kinfold.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, run_sql


def is_held_out(doc_ids):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2)


@pytest.fixture(scope="module")
def documents(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet")


@pytest.fixture(scope="module")
def misleading_dir(medium_dir, documents, tmp_path_factory):
    """Write tables with corrupted languages and labels in the held-out 25%, to detect leakage into training."""
    data_dir = tmp_path_factory.mktemp("misleading")
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    languages = documents.lang.mask(is_held_out(documents.doc_id), "xx")
    documents.assign(lang=languages).to_parquet(data_dir / "documents.parquet")
    corrupted_labels = pd.DataFrame(
        {"doc_id": documents.doc_id[is_held_out(documents.doc_id)], "toxic": 1}
    )
    pd.concat([labels[~is_held_out(labels.doc_id)], corrupted_labels]).to_parquet(
        data_dir / "labels.parquet", index=False
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["dedup_lines", "dedup_substrings", "dedup_documents", "dedup_embeddings"]
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    tables = {
        table_name: pq.read_table(f"{medium_dir}/{table_name}.parquet")
        for table_name in ("documents", "embeddings")
    }
    expected = run_sql(medium_dir, getattr(jobs_sql, name.upper()), **tables)
    assert_same_rows(getattr(jobs, name)(spark, medium_dir), expected)


def test_predicts_held_out_languages(spark, misleading_dir, documents):
    result = (
        jobs.predict_languages(spark, misleading_dir)
        .toPandas()
        .merge(documents, validate="1:1")
    )
    assert len(result) == len(documents) and result.held_out.equals(
        is_held_out(result.doc_id)
    )
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_flags_held_out_toxic_documents(spark, misleading_dir, medium_dir, documents):
    result = jobs.flag_toxicity(spark, misleading_dir).toPandas()
    assert (
        len(result) == len(documents)
        and (result.predicted == (result.score >= 0.3)).all()
    )
    labelled = result[result.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    false_positive_rate, recall = labelled.groupby("toxic").predicted.mean()
    assert false_positive_rate < 0.05 and recall > 0.8


def test_flags_documents_containing_benchmark_items(spark, medium_dir, documents):
    items = pd.read_parquet(f"{medium_dir}/benchmark.parquet").text
    result = (
        jobs.flag_contamination(spark, medium_dir)
        .toPandas()
        .merge(documents, validate="1:1")
    )
    assert result.n_items.tolist() == [
        sum(item in text for item in items) for text in result.text
    ]
    assert result.contaminated.equals(result.leaks != "") and result.contaminated.any()


def test_job_runs_from_cli(spark, small_dir, out):
    main(
        ["format_chats", "--data-dir", small_dir, "--output-dir", out, "--show", "0"],
        get_module_jobs(jobs),
    )
    turns = pd.read_parquet(f"{small_dir}/conversations.parquet").query(
        "role != 'system'"
    )
    result = pd.read_parquet(f"{out}/result")
    assert sorted(zip(result.conv_id, result.speaker)) == sorted(
        set(zip(turns.conv_id, turns.role))
    )
