"""DuckDB SQL equivalents of the jobs in ``rule_predictions``."""

from kinfold.plans.common_sql import PASSENGERS_CTE
from kinfold.plans.groups_sql import SIGNALS_CTE

_GROUP_RULE_QUERY = """
rates AS (
    SELECT passenger_id, split, protected,
        avg(if(protected, survived, NULL)) OVER (PARTITION BY ticket) AS ticket_rate,
        avg(if(protected, survived, NULL)) OVER (PARTITION BY surname) AS surname_rate
    FROM marked
)
SELECT passenger_id, protected,
    CASE WHEN ticket_rate IS NOT NULL THEN 'ticket' WHEN surname_rate IS NOT NULL THEN 'surname'
         ELSE 'none' END AS source,
    coalesce(ticket_rate, surname_rate) AS group_rate,
    if(protected, if(group_rate = 0, 0, 1), if(group_rate = 1, 1, 0)) AS survived,
    survived <> protected::int AS flipped
FROM rates WHERE split = 'test'"""

PREDICT_GROUP_RULE_BY_NAME = f"""WITH {PASSENGERS_CTE},
marked AS (SELECT *, by_name AS protected FROM passengers), {_GROUP_RULE_QUERY}"""

PREDICT_GROUP_RULE_BY_TITLE = f"""WITH {PASSENGERS_CTE},
marked AS (SELECT *, by_title AS protected FROM passengers), {_GROUP_RULE_QUERY}"""

PREDICT_ANY_OTHER_RULE = f"""WITH {PASSENGERS_CTE}, {SIGNALS_CTE}
SELECT passenger_id, two_pass_signal AS group_signal, by_title AS protected,
    if(by_title, two_pass_signal <> 0, two_pass_signal = 1)::int AS survived
FROM test JOIN signals USING (passenger_id)"""
