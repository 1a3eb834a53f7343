"""DuckDB SQL equivalents of the jobs in ``exploration``."""

from kinfold.plans.common_sql import PASSENGERS_CTE
from kinfold.plans.groups_sql import GROUP_SURVIVAL

EXPLORE_GROUP_EVIDENCE = f"""WITH {PASSENGERS_CTE},
marked AS (SELECT *, if(by_pattern_or_age, survived, NULL) AS witnessed FROM passengers)
SELECT passenger_id,
    count(witnessed) OVER mates AS ticket_count, avg(witnessed) OVER mates AS ticket_rate,
    count(witnessed) OVER namesakes AS surname_count, avg(witnessed) OVER namesakes AS surname_rate
FROM marked
WINDOW mates AS (PARTITION BY ticket), namesakes AS (PARTITION BY surname_key)
QUALIFY split = 'test'"""

EVIDENCE_HISTOGRAM = f"""WITH evidence AS ({EXPLORE_GROUP_EVIDENCE})
SELECT 'ticket' AS kind, ticket_count AS evidence_count, count(*) AS passengers FROM evidence GROUP BY ALL
UNION ALL SELECT 'surname', surname_count, count(*) FROM evidence GROUP BY ALL"""

SPLIT_OVERLAP = f"WITH {PASSENGERS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, (SELECT count(DISTINCT {key}) FROM train) AS train_keys,
        count(DISTINCT {key}) AS test_keys,
        count(DISTINCT {key}) FILTER ({key} IN (SELECT {key} FROM train)) AS shared_keys,
        count(*) AS test_rows, count(*) FILTER ({key} IN (SELECT {key} FROM train)) AS covered_rows
    FROM test""" for kind, key in (("ticket", "ticket"), ("surname", "surname_key")))

SHARED_TICKET_ROSTER = f"""WITH {PASSENGERS_CTE}
SELECT passenger_id, ticket,
    row_number() OVER (PARTITION BY ticket ORDER BY split DESC, passenger_id) AS member_no,
    split, full_name, sex, age, survived,
    count(*) FILTER (split = 'train') OVER (PARTITION BY ticket) AS train_members,
    count(*) FILTER (split = 'test') OVER (PARTITION BY ticket) AS test_members
FROM passengers QUALIFY train_members > 0 AND test_members > 0"""

SOLO_OUTCOMES = f"""WITH {PASSENGERS_CTE}
SELECT sex, pclass, count(*) AS passengers, sum(survived)::bigint AS survivors, avg(survived) AS survival_rate
FROM train WHERE group_id IN (SELECT group_id FROM passengers GROUP BY group_id HAVING count(*) = 1)
GROUP BY sex, pclass"""

COMPARE_PROTECTED_DEFINITIONS = f"""WITH {PASSENGERS_CTE}
SELECT by_title, by_name, by_age, by_title_or_age, by_pattern_or_age, count(*) AS passengers,
    count(*) FILTER (split = 'train') AS train_passengers, avg(survived) AS survival_rate
FROM passengers GROUP BY ALL"""

DESCRIBE_GROUP_SURVIVAL = f"""WITH feature AS (SELECT split, group_survival AS x FROM ({GROUP_SURVIVAL}))
SELECT split, count(*) AS passengers, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM feature GROUP BY split"""

COUNT_FEATURE_VALUES = f"""WITH {PASSENGERS_CTE},
wide AS (
    SELECT *, (pclass + CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 3 END)::text AS sex_pclass FROM passengers
)
SELECT feature, value, count(survived) AS train_passengers, count(*) - count(survived) AS test_passengers,
    avg(survived) AS survival_rate
FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (sex, sex_pclass, embarked, title_group, deck, raw_prefix))
GROUP BY feature, value"""
