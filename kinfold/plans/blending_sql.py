"""DuckDB reference queries for the jobs in ``blending``, evaluating every combination by brute force."""

from kinfold.plans.common_sql import LABELLED_SCORES_CTE, EQUAL_VOTE_EXPR

_BLEND_EXPR = """(p_forest * w_forest + p_kernel * w_kernel + p_boost_a * w_boost_a + p_boost_b * w_boost_b
    + p_boost_c * w_boost_c)"""

_THRESHOLD_STEPS_CTE = "steps AS (SELECT step::int AS step, step / 200 AS threshold FROM range(80, 120) numbers(step))"

SCORE_WEIGHT_DRAWS = f"""WITH {LABELLED_SCORES_CTE},
hits AS (
    SELECT draw_id, sum((({_BLEND_EXPR} >= 0.5)::int = survived)::int)::bigint AS n, count(*) AS passengers
    FROM weight_draws, labelled GROUP BY draw_id
)
SELECT draw_id, coalesce(n, 0) AS correct, n / passengers AS accuracy,
    row_number() OVER (ORDER BY n DESC, draw_id)::int AS place
FROM weight_draws LEFT JOIN hits USING (draw_id)"""

BLEND_STORED_SCORES = f"""
WITH winner AS (SELECT * FROM ({SCORE_WEIGHT_DRAWS}) JOIN weight_draws USING (draw_id) WHERE place = 1)
SELECT passenger_id, {_BLEND_EXPR} AS prob, (prob >= 0.5)::int AS survived, draw_id, accuracy AS oof_accuracy
FROM test_scores, winner"""

RUN_AVERAGED_BLEND = f"""
WITH means AS (
    SELECT passenger_id, run_no, avg(COLUMNS('^p_')) FROM (SELECT DISTINCT * FROM fold_scores)
    GROUP BY passenger_id, run_no
),
winners AS (
    SELECT run_no, draw_id
    FROM weight_draws, (FROM means LEFT JOIN train_passengers USING (passenger_id))
    GROUP BY run_no, draw_id
    QUALIFY row_number() OVER (
        PARTITION BY run_no ORDER BY count(*) FILTER (({_BLEND_EXPR} >= 0.5)::int = survived) DESC, draw_id
    ) = 1
)
SELECT passenger_id, count(*) AS runs, avg({_BLEND_EXPR}) AS prob, (prob >= 0.5)::int AS survived
FROM means JOIN test_passengers USING (passenger_id) JOIN winners USING (run_no)
    JOIN weight_draws USING (draw_id)
GROUP BY passenger_id"""

THRESHOLD_SWEEP = f"""WITH {LABELLED_SCORES_CTE}, {_THRESHOLD_STEPS_CTE}
SELECT step, threshold, count(*) FILTER (p_equal_vote >= threshold) AS predicted_1,
    count(*) FILTER ((p_equal_vote >= threshold)::int = survived) AS correct,
    correct / nullif(count(survived), 0) AS accuracy,
    row_number() OVER (ORDER BY correct DESC, step <> 100, step) = 1 AS chosen
FROM steps LEFT JOIN labelled ON true GROUP BY step, threshold"""

THRESHOLD_BY_SEGMENT = f"""WITH {LABELLED_SCORES_CTE}, {_THRESHOLD_STEPS_CTE},
tuned AS (
    SELECT sex, pclass, threshold AS best FROM steps, labelled GROUP BY sex, pclass, step, threshold
    QUALIFY row_number() OVER (
        PARTITION BY sex, pclass
        ORDER BY count(*) FILTER ((p_equal_vote >= threshold)::int = survived) DESC, step <> 100, step
    ) = 1
)
SELECT passenger_id, {EQUAL_VOTE_EXPR} AS prob, coalesce(best, 0.5) AS threshold, (prob >= threshold)::int AS survived
FROM test_passengers JOIN test_scores USING (passenger_id) LEFT JOIN tuned USING (sex, pclass)"""
