"""DuckDB reference queries for the jobs in ``corrections``."""

from kinfold.plans.common_sql import (
    IMPUTED_PASSENGERS_CTE,
    OUTCOMES_CTE,
    PASSENGERS_CTE,
    PREDICTIONS_CTE,
    EQUAL_VOTE_EXPR,
)

# Applies each rule set to every submission.
RULE_SETS_CTE = f"""{IMPUTED_PASSENGERS_CTE}, {PREDICTIONS_CTE},
marked AS (
    SELECT *, by_title OR coalesce(age_by_levels < 14, false) AS by_filled_age,
        if(by_title_or_age, survived, NULL) AS witnessed, if(by_filled_age, survived, NULL) AS aged_witnessed
    FROM filled
),
evidence AS (
    SELECT passenger_id, group_id, by_title_or_age AS protected, by_filled_age,
        count(witnessed) OVER party AS group_count, avg(witnessed) OVER party AS group_rate,
        count(witnessed) OVER mates AS ticket_count, avg(witnessed) OVER mates AS ticket_rate,
        count(witnessed) OVER kin AS kin_count, avg(witnessed) OVER kin AS kin_rate,
        avg(aged_witnessed) OVER mates AS aged_ticket_rate, avg(aged_witnessed) OVER kin AS aged_kin_rate,
        surname, count(survived) OVER namesakes AS train_bearers, count(*) OVER namesakes AS bearers
    FROM marked
    WINDOW party AS (PARTITION BY group_id), mates AS (PARTITION BY ticket),
        kin AS (PARTITION BY surname_key, pclass), namesakes AS (PARTITION BY surname_key)
    QUALIFY split = 'test'
),
ruled AS (
    SELECT *,
        CASE WHEN protected AND original = 1 AND group_rate = 0 THEN 'group_died'
             WHEN NOT protected AND original = 0 AND group_rate = 1 THEN 'group_survived' END AS composite,
        CASE WHEN NOT protected OR original = 0 THEN NULL
             WHEN ticket_rate = 0 THEN 'ticket'
             WHEN surname <> '' AND train_bearers <= 4 AND kin_count >= 2 AND kin_rate = 0 THEN 'surname'
             END AS conservative,
        CASE WHEN NOT by_filled_age OR original = 0 THEN NULL
             WHEN aged_ticket_rate = 0 THEN 'ticket'
             WHEN bearers <= 4 AND aged_kin_rate = 0 THEN 'surname' END AS final
    FROM evidence JOIN predictions USING (passenger_id)
),
first_pass AS (
    SELECT passenger_id, submission, original, surname_key, sex, pclass, age,
        CASE WHEN sex = 'male' AND bool_and(original = 0) FILTER (sex = 'female') OVER mates THEN 0
             WHEN sex = 'female' AND bool_and(original = 1) FILTER (sex = 'male') OVER mates THEN 1
             ELSE original END AS after_ticket
    FROM test JOIN predictions USING (passenger_id) WINDOW mates AS (PARTITION BY submission, ticket)
),
second_pass AS (
    SELECT passenger_id, submission, original, after_ticket,
        if(pclass = 3 AND age < 14 AND bool_or(sex = 'female' AND after_ticket = 0) OVER namesakes,
           0, after_ticket) AS consistent,
        if(consistent = original, NULL, if(after_ticket <> original, 'ticket', 'surname')) AS family
    FROM first_pass WINDOW namesakes AS (PARTITION BY submission, surname_key)
),
changes AS (
    SELECT submission, rule_set, passenger_id, original, 1 - original AS corrected, reason
    FROM (
        UNPIVOT (FROM ruled JOIN second_pass USING (passenger_id, submission, original))
        ON composite, conservative, final, family INTO NAME rule_set VALUE reason
    )
)"""

CORRECT_COMPOSITE_GROUP = f"""WITH {RULE_SETS_CTE}
SELECT e.passenger_id, e.group_id, e.group_count AS evidence_count, original,
    if(composite IS NULL, original, 1 - original) AS survived, coalesce(composite, 'none') AS rule
FROM evidence e LEFT JOIN ruled ON ruled.passenger_id = e.passenger_id AND submission = 'candidate'"""

CORRECT_CONSERVATIVE = f"""WITH {RULE_SETS_CTE}
SELECT test.passenger_id, original, if(conservative IS NULL, original, 0) AS survived,
    coalesce(conservative, 'none') AS rule,
    CASE conservative WHEN 'ticket' THEN ticket_count WHEN 'surname' THEN kin_count ELSE 0 END
        AS evidence_count
FROM test LEFT JOIN ruled ON ruled.passenger_id = test.passenger_id AND submission = 'baseline'"""

CORRECT_FINAL = f"""WITH {RULE_SETS_CTE}
SELECT passenger_id, original, if(final IS NULL, original, 0) AS survived, coalesce(final, 'none') AS rule
FROM ruled WHERE submission = 'baseline'"""

CORRECT_FAMILY_CONSISTENCY = f"""WITH {RULE_SETS_CTE}
SELECT passenger_id, original, coalesce(after_ticket, original) AS after_ticket,
    coalesce(consistent, original) AS survived
FROM predictions LEFT JOIN second_pass USING (passenger_id, submission, original)
WHERE submission = 'revised'"""

CORRECTION_AUDIT_LOG = f"""WITH {RULE_SETS_CTE}
SELECT submission, rule_set, passenger_id, full_name, sex, pclass, ticket, original, corrected, reason
FROM changes JOIN test USING (passenger_id)"""

CORRECTION_IMPACT = f"""WITH {RULE_SETS_CTE}, {OUTCOMES_CTE},
lines AS (
    SELECT DISTINCT submission, unnest(['composite', 'conservative', 'final', 'family']) AS rule_set
    FROM submissions
)
SELECT submission, rule_set, count(*) FILTER (corrected = 0) AS to_die,
    count(*) FILTER (corrected = 1) AS to_survive, count(*) FILTER (corrected = outcome) AS repaired,
    count(*) FILTER (original = outcome) AS spoiled, count(corrected) - count(outcome) AS unjudged
FROM lines LEFT JOIN changes USING (submission, rule_set) LEFT JOIN outcomes USING (passenger_id)
GROUP BY submission, rule_set"""

CORRECT_BORDERLINE = f"""WITH {PASSENGERS_CTE},
scored AS (
    SELECT passenger_id, {EQUAL_VOTE_EXPR} AS prob, (prob >= 0.5)::int AS original,
        (SELECT if(count(DISTINCT survived) = 1, min(survived), NULL) FROM train
         WHERE train.ticket = test.ticket AND train.by_age) AS ticket_signal
    FROM test JOIN test_scores USING (passenger_id)
)
SELECT *, if(prob >= 0.3e0 AND prob <= 0.7e0, coalesce(ticket_signal, original), original) AS survived
FROM scored"""

SUGGEST_CORRECTIONS = f"""WITH {PASSENGERS_CTE}, {PREDICTIONS_CTE},
tickets AS (
    SELECT ticket, count(*) AS evidence_count, avg(survived) AS rate FROM train WHERE by_pattern_or_age
    GROUP BY ticket
)
SELECT passenger_id, full_name, pclass, ticket, original, 1 - original AS suggested, evidence_count
FROM test JOIN predictions USING (passenger_id) JOIN tickets USING (ticket)
WHERE submission = 'baseline' AND original = by_pattern_or_age::int AND rate = 1 - original"""
