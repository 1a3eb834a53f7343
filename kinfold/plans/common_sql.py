"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

They use straightforward window frames and correlated subqueries, so they stay independent of the
Spark implementations that the tests compare them against.
"""

# Window frame covering every row in the partition except the current row.
EXCLUDE_CURRENT_ROW_FRAME = (
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW"
)
# Window frame covering every row in the partition outside the current row's fold.
OTHER_FOLDS_FRAME = "ORDER BY fold_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"

EQUAL_VOTE_EXPR = "(p_forest + p_kernel + p_boost_a + p_boost_b + p_boost_c) / 5"

PASSENGERS_CTE = r"""
records AS (
    SELECT *, 'train' AS split FROM train_passengers
    UNION ALL BY NAME
    SELECT *, 'test' AS split FROM test_passengers
),
parsed AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare),
        regexp_replace(split_part(full_name, ',', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS surname,
        regexp_replace(split_part(split_part(full_name, ',', 2), '.', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            AS title,
        regexp_extract_all(ticket, '[^\s\pZ]+') AS tokens,
        count(*) OVER (PARTITION BY ticket) AS ticket_size
    FROM records
),
passengers AS (
    SELECT *,
        lower(surname) AS surname_key,
        CASE WHEN title IN ('Mlle', 'Ms') THEN 'Miss'
             WHEN title = 'Mme' THEN 'Mrs'
             WHEN title IN ('Lady', 'Countess', 'the Countess', 'Don', 'Dona', 'Sir', 'Jonkheer')
                 THEN 'Royalty'
             WHEN title IN ('Capt', 'Col', 'Major', 'Dr', 'Rev') THEN 'Officer'
             ELSE title END AS title_group,
        if(cabin IS NULL OR cabin[1] = 'T', 'U', cabin[1]) AS deck,
        if(len(tokens) > 1, upper(replace(replace(tokens[1], '.', ''), '/', '')), 'NONE') AS raw_prefix,
        sibsp + parch + 1 AS family_size,
        if(ticket_size > 1, 'ticket_' || ticket,
           'family_' || lower(surname) || '_' || pclass || '_' || coalesce(embarked, 'nan')) AS group_id,
        sex = 'female' OR title = 'Master' AS by_title,
        sex = 'female' OR contains(full_name, 'Master') AS by_name,
        sex = 'female' OR full_name LIKE '%Master_%' AS by_pattern,
        sex = 'female' OR coalesce(age < 14, false) AS by_age,
        by_title OR by_age AS by_title_or_age,
        by_pattern OR by_age AS by_pattern_or_age
    FROM parsed
),
train AS (SELECT * FROM passengers WHERE split = 'train'),
test AS (SELECT * FROM passengers WHERE split = 'test')"""

IMPUTED_PASSENGERS_CTE = f"""{PASSENGERS_CTE},
known AS (
    SELECT *, if(split = 'train', age, NULL) AS train_age, if(split = 'train', fare, NULL) AS train_fare
    FROM passengers
),
filled AS (
    SELECT *,
        median(train_age) OVER (PARTITION BY pclass, sex, title_group) AS class_sex_title_age,
        median(train_age) OVER (PARTITION BY pclass, sex) AS class_sex_age,
        median(train_age) OVER () AS overall_age,
        coalesce(age, class_sex_title_age, class_sex_age, overall_age) AS age_by_levels,
        coalesce(age, median(train_age) OVER (PARTITION BY title_group), overall_age) AS age_by_title,
        coalesce(fare, median(train_fare) OVER (PARTITION BY pclass), median(train_fare) OVER ())
            AS fare_by_class,
        coalesce(embarked, (SELECT embarked FROM train WHERE embarked IS NOT NULL
                            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS port_by_mode
    FROM known
)"""

PREDICTIONS_CTE = """
predictions AS (SELECT DISTINCT passenger_id, submission, survived AS original FROM submissions)"""

OUTCOMES_CTE = """
outcomes AS (
    SELECT passenger_id, report_id, survived AS outcome FROM outcome_reports WHERE survived IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY reported_at DESC, report_id DESC) = 1
)"""

FOLD_MEMBERS_CTE = f"""
fold_members AS (
    SELECT passenger_id, repeat_no, folds[repeat_no + 1] AS fold_no, ({EQUAL_VOTE_EXPR} >= 0.5)::int AS original
    FROM oof_scores, (VALUES (0), (1), (2)) repeats(repeat_no)
)"""

LABELLED_SCORES_CTE = f"""
labelled AS (
    SELECT oof_scores.*, {EQUAL_VOTE_EXPR} AS p_equal_vote, survived, sex, pclass
    FROM oof_scores JOIN train_passengers USING (passenger_id)
)"""

FIT_SCORES_CTE = """
fit_scores AS (
    SELECT * REPLACE (model[3:] AS model)
    FROM (UNPIVOT (SELECT DISTINCT * FROM fold_scores) ON COLUMNS('^p_') INTO NAME model VALUE prob)
),
run_means AS (
    SELECT passenger_id, run_no, model, count(*) AS fits, avg(prob) AS prob FROM fit_scores GROUP BY ALL
)"""
