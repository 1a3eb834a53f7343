"""DuckDB SQL equivalents of the jobs in ``groups``."""

from kinfold.plans.common_sql import (
    FOLD_MEMBERS_CTE,
    OTHER_FOLDS_FRAME,
    EXCLUDE_CURRENT_ROW_FRAME,
    PASSENGERS_CTE,
)

GROUP_SURVIVAL_CTE = f"""
survival AS (
    SELECT passenger_id,
        CASE WHEN count(survived) OVER mates > 0 THEN 'ticket'
             WHEN surname <> '' AND count(survived) OVER (PARTITION BY surname_key) > 1 THEN 'surname'
             ELSE 'none' END AS source,
        CASE source WHEN 'ticket' THEN count(survived) OVER mates
                    WHEN 'surname' THEN count(survived) OVER namesakes ELSE 0 END AS evidence_count,
        CASE source WHEN 'ticket' THEN avg(survived) OVER mates
                    WHEN 'surname' THEN avg(survived) OVER namesakes ELSE 0.5 END AS group_survival
    FROM passengers
    WINDOW mates AS (PARTITION BY ticket {EXCLUDE_CURRENT_ROW_FRAME}), namesakes AS (PARTITION BY surname_key {EXCLUDE_CURRENT_ROW_FRAME})
)"""

SIGNALS_CTE = f"""
best_outcomes AS (
    SELECT passenger_id,
        if(fare IS NULL, NULL, max(survived::double) OVER (PARTITION BY surname, fare {EXCLUDE_CURRENT_ROW_FRAME})) AS in_family,
        max(survived::double) OVER (PARTITION BY ticket {EXCLUDE_CURRENT_ROW_FRAME}) AS on_ticket
    FROM passengers
),
signals AS (
    SELECT passenger_id, coalesce(in_family, 0.5) AS family_signal, coalesce(on_ticket, 0.5) AS ticket_signal,
        coalesce(in_family, on_ticket, 0.5) AS combined_signal,
        coalesce(greatest(in_family, on_ticket), 0.5) AS two_pass_signal
    FROM best_outcomes
)"""

GROUP_SIZES = f"""WITH {PASSENGERS_CTE}
SELECT passenger_id, split, ticket_size, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    family_size, greatest(ticket_size, family_size) AS max_group_size, fare / ticket_size AS fare_per_person
FROM passengers"""

GROUP_SURVIVAL = f"""WITH {PASSENGERS_CTE}, {GROUP_SURVIVAL_CTE}
SELECT passenger_id, split, source, evidence_count, group_survival
FROM passengers JOIN survival USING (passenger_id)"""

ANY_OTHER_OUTCOMES = f"WITH {PASSENGERS_CTE}, {SIGNALS_CTE} SELECT * FROM signals"

GROUP_EVIDENCE_TABLE = f"""WITH {PASSENGERS_CTE},
keyed AS (
    SELECT 'ticket' AS kind, ticket AS group_key, survived, by_title_or_age AS protected FROM train
    UNION ALL SELECT 'surname', surname_key, survived, by_title_or_age FROM train
    UNION ALL SELECT 'surname_class', surname_key || '|' || pclass, survived, by_title_or_age FROM train
)
SELECT kind, group_key, count(*) AS members, avg(survived) AS survival_rate,
    count(*) FILTER (protected) AS protected_count,
    count(*) FILTER (protected AND survived = 1) AS protected_survivors,
    avg(survived) FILTER (protected) AS protected_rate,
    CASE WHEN protected_rate IS NULL THEN 'none' WHEN protected_rate = 0 THEN 'all_died'
         WHEN protected_rate = 1 THEN 'all_survived' ELSE 'mixed' END AS verdict
FROM keyed GROUP BY kind, group_key"""

FOLD_SAFE_EVIDENCE = f"""WITH {PASSENGERS_CTE}, {FOLD_MEMBERS_CTE}
SELECT passenger_id, repeat_no, fold_no, group_id,
    count(if(by_pattern_or_age, survived, NULL)) OVER evidence AS evidence_count,
    avg(if(by_pattern_or_age, survived, NULL)) OVER evidence AS evidence_rate
FROM train JOIN fold_members USING (passenger_id)
WINDOW evidence AS (PARTITION BY group_id, repeat_no {OTHER_FOLDS_FRAME})"""

FOLD_SAFE_GROUP_SURVIVAL = f"""WITH {PASSENGERS_CTE}, {FOLD_MEMBERS_CTE}
SELECT passenger_id, repeat_no, fold_no,
    CASE WHEN count(survived) OVER mates > 0 THEN 'ticket'
         WHEN surname <> '' AND count(survived) OVER namesakes > 1 THEN 'surname' ELSE 'none' END AS source,
    CASE source WHEN 'ticket' THEN avg(survived) OVER mates
                WHEN 'surname' THEN avg(survived) OVER namesakes ELSE 0.5 END AS fold_safe,
    coalesce(avg(survived) OVER (PARTITION BY ticket, repeat_no {EXCLUDE_CURRENT_ROW_FRAME}),
             if(surname = '', NULL, avg(survived) OVER (PARTITION BY surname_key, repeat_no {EXCLUDE_CURRENT_ROW_FRAME})),
             0.5) AS leave_one_out
FROM train JOIN fold_members USING (passenger_id)
WINDOW mates AS (PARTITION BY ticket, repeat_no {OTHER_FOLDS_FRAME}),
    namesakes AS (PARTITION BY surname_key, repeat_no {OTHER_FOLDS_FRAME})"""

LINKED_TRAVEL_GROUPS = f"""WITH RECURSIVE {PASSENGERS_CTE},
bookings AS (SELECT DISTINCT ticket, surname, fare FROM passengers WHERE surname <> ''),
links AS (
    SELECT DISTINCT a.ticket, b.ticket AS neighbour FROM bookings a JOIN bookings b USING (surname, fare)
    WHERE a.ticket <> b.ticket
),
roots(ticket, root) USING KEY (ticket) AS (
    SELECT ticket, min(passenger_id) FROM passengers GROUP BY ticket
    UNION ALL
    SELECT neighbour, min(roots.root)
    FROM roots JOIN links USING (ticket) JOIN recurring.roots so_far ON so_far.ticket = neighbour
    WHERE roots.root < so_far.root GROUP BY neighbour
)
SELECT passenger_id, root AS group_root, count(*) OVER (PARTITION BY root) AS group_size,
    count(survived) OVER party AS evidence_count, coalesce(avg(survived) OVER party, 0.5) AS group_survival
FROM passengers JOIN roots USING (ticket)
WINDOW party AS (PARTITION BY root {EXCLUDE_CURRENT_ROW_FRAME})"""
