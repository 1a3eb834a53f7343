"""DuckDB SQL equivalents of the jobs in ``submissions``."""

from kinfold.plans.common_sql import OUTCOMES_CTE, PASSENGERS_CTE, PREDICTIONS_CTE

_NAMED_SUBMISSIONS_CTE = f"{PREDICTIONS_CTE}, " + ", ".join(
    f"{name}_rows AS (SELECT passenger_id, original AS {name} FROM predictions WHERE submission = '{name}')"
    for name in ("baseline", "candidate", "revised")
)

EXPORT_SUBMISSIONS = f"""WITH {PREDICTIONS_CTE},
matched AS (SELECT *, passenger_id IN (SELECT passenger_id FROM test_passengers) AS known FROM predictions)
SELECT submission, count(*) FILTER (known) AS written,
    count(*) FILTER (known AND original = 0) AS predicted_0,
    count(*) FILTER (known AND original = 1) AS predicted_1, avg(original) FILTER (known) AS share_1,
    count(*) FILTER (NOT known) AS unknown_ids,
    (SELECT count(*) FROM test_passengers) - count(*) FILTER (known) AS missing_passengers
FROM matched GROUP BY submission"""

COMPARE_TWO_SUBMISSIONS = f"""WITH {PASSENGERS_CTE}, {_NAMED_SUBMISSIONS_CTE}
SELECT passenger_id, baseline, revised, full_name, sex, age, pclass, ticket, sibsp, parch
FROM test JOIN baseline_rows USING (passenger_id) JOIN revised_rows USING (passenger_id)
WHERE baseline <> revised"""

COMPARE_THREE_SUBMISSIONS = f"""WITH {_NAMED_SUBMISSIONS_CTE}
SELECT passenger_id, baseline, candidate, revised,
    ['to_die', 'same', 'to_survive'][candidate - baseline + 2] AS candidate_change,
    ['to_die', 'same', 'to_survive'][revised - baseline + 2] AS revised_change, full_name, sex, pclass, ticket
FROM test_passengers JOIN baseline_rows USING (passenger_id) JOIN candidate_rows USING (passenger_id)
    JOIN revised_rows USING (passenger_id)
WHERE candidate <> baseline OR revised <> baseline"""

HOLDOUT_SCORE = f"""WITH {PREDICTIONS_CTE}, {OUTCOMES_CTE}
SELECT submission, (SELECT count(*) FROM outcomes) AS outcomes, count(outcome) AS scored,
    count(*) FILTER (original = outcome) AS correct,
    count(*) FILTER (original = 1 AND outcome = 0) AS false_1,
    count(*) FILTER (original = 0 AND outcome = 1) AS false_0,
    correct / nullif((SELECT count(*) FROM outcomes), 0) AS accuracy
FROM predictions LEFT JOIN outcomes USING (passenger_id) GROUP BY submission"""

SUBMISSION_AGREEMENT = f"""WITH {PREDICTIONS_CTE},
files AS (SELECT DISTINCT submission FROM submissions),
pairs AS (
    SELECT a.submission AS submission_a, b.submission AS submission_b
    FROM files a JOIN files b ON a.submission < b.submission
),
steps AS (
    SELECT a.submission AS submission_a, b.submission AS submission_b, b.original - a.original AS step
    FROM predictions a JOIN predictions b USING (passenger_id)
)
SELECT submission_a, submission_b, count(step) AS compared, count(*) FILTER (step = 1) AS to_survive,
    count(*) FILTER (step = -1) AS to_die, avg((step = 0)::int) AS agreement
FROM pairs LEFT JOIN steps USING (submission_a, submission_b) GROUP BY submission_a, submission_b"""
