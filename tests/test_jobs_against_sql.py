"""Verify that every job with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from tests.helpers import assert_same_rows, find_jobs_with_sql, run_sql

JOBS = find_jobs_with_sql()


def assert_job_matches_sql(spark, job_name, data_dir):
    job, query = JOBS[job_name]
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, query))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_typical_data(spark, small_dir, name):
    assert_job_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases_with_hot_keys_and_shuffle_joins(
    spark, odd_dir, as_if_large, monkeypatch, name
):
    monkeypatch.setattr("kinfold.operators.lookup.HOT_KEY_ROWS", 3)
    monkeypatch.setattr("kinfold.operators.lookup.MAX_HOT_KEYS", 4)
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)
