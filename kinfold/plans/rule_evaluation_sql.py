"""DuckDB SQL equivalents of the jobs in ``rule_evaluation``."""

from kinfold.plans.common_sql import (
    IMPUTED_PASSENGERS_CTE,
    FOLD_MEMBERS_CTE,
    OTHER_FOLDS_FRAME,
    EXCLUDE_CURRENT_ROW_FRAME,
    PASSENGERS_CTE,
)

EVALUATE_GROUP_RULE = f"""WITH {PASSENGERS_CTE},
marked AS (SELECT *, by_pattern_or_age AS protected, if(protected, survived, NULL) AS witnessed FROM train)
SELECT passenger_id, group_id, protected, count(witnessed) OVER evidence AS evidence_count,
    if(protected, coalesce(max(witnessed) OVER evidence, 1), coalesce(min(witnessed) OVER evidence, 0))
        AS predicted,
    survived, predicted = survived AS correct
FROM marked WINDOW evidence AS (PARTITION BY group_id {EXCLUDE_CURRENT_ROW_FRAME})"""

RULE_ERROR_SEGMENTS = f"""
SELECT sex, pclass, survived, count(*) AS passengers, count(*) FILTER (NOT correct) AS errors,
    errors / passengers AS error_rate
FROM ({EVALUATE_GROUP_RULE}) JOIN train_passengers USING (passenger_id, survived)
GROUP BY sex, pclass, survived"""

EVIDENCE_RELIABILITY = f"""WITH {PASSENGERS_CTE},
judged AS (
    SELECT by_pattern_or_age AS protected, pclass, survived,
        avg(if(protected, survived, NULL)) OVER (PARTITION BY group_id {EXCLUDE_CURRENT_ROW_FRAME}) AS rate
    FROM train
)
SELECT protected, pclass,
    CASE WHEN rate IS NULL THEN 'none' WHEN rate = 0 THEN 'all_died' WHEN rate = 1 THEN 'all_survived'
         ELSE 'mixed' END AS verdict,
    count(*) AS passengers, sum(survived)::bigint AS survivors, avg(survived) AS survival_rate
FROM judged GROUP BY ALL"""

# Must come after the ``filled`` and ``fold_members`` CTEs.
HYBRID_PREDICTIONS_CTE = f"""
marked AS (
    SELECT *, by_pattern OR coalesce(age_by_levels < 14, false) AS protected,
        if(protected, survived, NULL) AS witnessed
    FROM filled JOIN fold_members USING (passenger_id) WHERE split = 'train'
),
hybrid AS (
    SELECT *,
        avg(witnessed) OVER (PARTITION BY group_id, repeat_no {OTHER_FOLDS_FRAME}) AS fold_rate,
        avg(witnessed) OVER (PARTITION BY group_id, repeat_no {EXCLUDE_CURRENT_ROW_FRAME}) AS others_rate,
        CASE WHEN protected AND fold_rate = 0 THEN 0 WHEN NOT protected AND fold_rate = 1 THEN 1
             ELSE original END AS hybrid_pred
    FROM marked
)"""

HYBRID_FOLD_ACCURACY = f"""WITH {IMPUTED_PASSENGERS_CTE}, {FOLD_MEMBERS_CTE}, {HYBRID_PREDICTIONS_CTE}
SELECT repeat_no, fold_no, count(*) AS passengers, avg((original = survived)::int) AS model_accuracy,
    avg((hybrid_pred = survived)::int) AS hybrid_accuracy
FROM hybrid GROUP BY repeat_no, fold_no"""

CORRECTION_TALLY = f"""WITH {IMPUTED_PASSENGERS_CTE}, {FOLD_MEMBERS_CTE}, {HYBRID_PREDICTIONS_CTE},
directions AS (
    SELECT 'to_die' AS direction, count(*) AS corrections, count(*) FILTER (survived = 0) AS helpful
    FROM hybrid WHERE repeat_no = 0 AND protected AND original = 1 AND others_rate = 0
    UNION ALL
    SELECT 'to_survive', count(*), count(*) FILTER (survived = 1)
    FROM hybrid WHERE repeat_no = 0 AND NOT protected AND original = 0 AND others_rate = 1
)
SELECT * FROM directions
UNION ALL SELECT 'total', sum(corrections)::bigint, sum(helpful)::bigint FROM directions"""
