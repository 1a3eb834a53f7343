"""Test that workspace cleanup deletes only superseded intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

from kinfold.session import run_concurrently
from kinfold.sources.workspace import materialize_with_cleanup, materialize, release


def is_stored(table):
    return all(
        Path(urlparse(file_uri).path).exists() for file_uri in table.inputFiles()
    )


def test_materialize_with_cleanup_deletes_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3), "earlier")
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.extend(
            [
                materialize(existing_df, "step"),
                *run_concurrently(spark, lambda: materialize(existing_df, "beside")),
            ]
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert materialize_with_cleanup(build_result, "result").count() == 6
    assert is_stored(existing_df) and not any(map(is_stored, intermediate_dfs))


def test_release_does_not_delete_caller_owned_table(spark, out):
    spark.range(3).write.parquet(out)
    external_df = spark.read.parquet(out)
    release(external_df)
    assert is_stored(external_df)
