"""DuckDB SQL equivalents of the jobs in ``model_scores``."""

from kinfold.plans.common_sql import FIT_SCORES_CTE, LABELLED_SCORES_CTE

_PREDICTED_CTE = f"""{LABELLED_SCORES_CTE},
predicted AS (
    SELECT model[3:] AS model, survived, (prob >= 0.5)::int AS prediction
    FROM (UNPIVOT labelled ON COLUMNS('^p_') INTO NAME model VALUE prob)
)"""

_MODELS_CTE = """
models(model, listed) AS (
    VALUES ('forest', 1), ('kernel', 2), ('boost_a', 3), ('boost_b', 4), ('boost_c', 5)
)"""

STORE_MODEL_SCORES = """
SELECT passenger_id, split, model[3:] AS model, prob
FROM (
    UNPIVOT (
        SELECT *, 'train' AS split FROM oof_scores
        UNION ALL BY NAME SELECT *, 'test' AS split FROM test_scores
    ) ON COLUMNS('^p_') INTO NAME model VALUE prob
)"""

AVERAGE_FOLD_SCORES = f"WITH {FIT_SCORES_CTE} SELECT * FROM run_means"

FOLD_ACCURACY = f"""WITH {FIT_SCORES_CTE}
SELECT run_no, repeat_no, fold_no, model, count(*) AS passengers,
    count(*) FILTER ((prob >= 0.5)::int = survived) AS correct, correct / passengers AS accuracy
FROM fit_scores JOIN train_passengers USING (passenger_id) GROUP BY run_no, repeat_no, fold_no, model"""

RUN_STABILITY = f"""WITH {FIT_SCORES_CTE},
by_run AS (
    SELECT run_no, model, avg(((prob >= 0.5)::int = survived)::int) AS accuracy
    FROM run_means JOIN train_passengers USING (passenger_id) GROUP BY run_no, model
)
SELECT model, count(*) AS runs, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
    min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy
FROM by_run GROUP BY model"""

MODEL_LEADERBOARD = f"""WITH {_PREDICTED_CTE}, {_MODELS_CTE},
placed AS (
    SELECT model, count(survived) AS passengers, count(*) FILTER (prediction = survived) AS correct,
        correct / nullif(passengers, 0) AS accuracy,
        row_number() OVER (ORDER BY correct DESC, listed)::int AS place
    FROM (FROM models UNION ALL VALUES ('equal_vote', 6)) LEFT JOIN predicted USING (model)
    GROUP BY model, listed
)
SELECT *, place = (SELECT min(place) FROM placed WHERE model <> 'equal_vote') AS best_single FROM placed"""

CLASSIFICATION_REPORT = f"""WITH {_PREDICTED_CTE}, {_MODELS_CTE},
classes AS (
    SELECT model, outcome::varchar AS label,
        coalesce(avg((survived = outcome)::int) FILTER (prediction = outcome), 0) AS p,
        coalesce(avg((prediction = outcome)::int) FILTER (survived = outcome), 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, count(*) FILTER (survived = outcome) AS n
    FROM (SELECT model, unnest([0, 1]) AS outcome FROM models) LEFT JOIN predicted USING (model)
    GROUP BY model, outcome
)
SELECT model, label, p AS precision_value, r AS recall_value, f AS f1_value, n AS support FROM classes
UNION ALL SELECT model, 'macro', avg(p), avg(r), avg(f), sum(n)::bigint FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', sum(p * n) / greatest(sum(n), 1), sum(r * n) / greatest(sum(n), 1),
    sum(f * n) / greatest(sum(n), 1), sum(n)::bigint
FROM classes GROUP BY model"""

MODEL_CORRELATION = f"""WITH {_MODELS_CTE},
probs AS (SELECT * FROM ({STORE_MODEL_SCORES}) WHERE split = 'train'),
measured AS (
    SELECT a.model AS model_a, b.model AS model_b, corr(a.prob, b.prob) AS correlation
    FROM probs a JOIN probs b USING (passenger_id) GROUP BY a.model, b.model HAVING isfinite(correlation)
)
SELECT model_a, model_b, correlation
FROM (SELECT a.model AS model_a, b.model AS model_b FROM models a, models b)
    LEFT JOIN measured USING (model_a, model_b)"""
