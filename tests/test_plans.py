"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from kinfold.plans import features, groups, model_scores, submissions


@pytest.fixture
def final_plan(spark, small_dir, as_if_large, capsys):
    """Provide a function that runs a job as if its tables were large and returns the final AQE plan."""

    def run_and_explain(job):
        result_df = job(spark, small_dir)
        result_df.collect()
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "job",
    [
        groups.group_survival,
        groups.any_other_outcomes,
        groups.group_sizes,
        groups.fold_safe_group_survival,
        model_scores.model_leaderboard,
        submissions.submission_agreement,
    ],
)
def test_group_jobs_avoid_windows_cross_joins_and_python_udfs(final_plan, job):
    assert not re.search(
        "Window|Cartesian|NestedLoop|Python|Pandas|Arrow", final_plan(job)
    )


def test_group_survival_reuses_exchanges_and_prunes_columns(final_plan):
    plan = final_plan(groups.group_survival)
    assert plan.count("ReusedExchange") == 2
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {"passenger_id", "survived", "full_name", "ticket"}


@pytest.mark.parametrize(
    "job", [features.parse_names, features.repeated_stratified_folds]
)
def test_row_wise_jobs_do_not_shuffle(final_plan, job):
    assert "Exchange" not in final_plan(job)
