"""DuckDB SQL equivalents of the jobs in ``features``."""

from kinfold.plans.common_sql import (
    IMPUTED_PASSENGERS_CTE,
    FOLD_MEMBERS_CTE,
    OTHER_FOLDS_FRAME,
    PASSENGERS_CTE,
)
from kinfold.plans.groups_sql import SIGNALS_CTE, GROUP_SURVIVAL_CTE

ALL_FEATURES_CTE = f"""{IMPUTED_PASSENGERS_CTE}, {GROUP_SURVIVAL_CTE}, {SIGNALS_CTE},
features AS (
    SELECT * EXCLUDE (age, embarked),
        ln(1 + fare_by_class) AS log_fare,
        ln(1 + fare_by_class / ticket_size) AS log_fare_per_person,
        if(count(survived) OVER (PARTITION BY raw_prefix) < 5, 'RARE', raw_prefix) AS ticket_prefix,
        (cabin IS NOT NULL)::int AS has_cabin,
        (family_size = 1)::int AS is_alone,
        (family_size IN (2, 3, 4))::int AS small_family,
        CASE sex WHEN 'male' THEN pclass WHEN 'female' THEN pclass + 3 END AS sex_pclass
    FROM filled JOIN survival USING (passenger_id) JOIN signals USING (passenger_id)
)"""

FEATURES_BASIC = f"""WITH {ALL_FEATURES_CTE}
SELECT passenger_id, split, survived, pclass, sex, age_by_levels AS age, sibsp, parch, log_fare,
    log_fare_per_person, port_by_mode AS embarked, title_group, deck, family_size,
    greatest(ticket_size, family_size) AS max_group_size,
    if(source = 'ticket', group_survival, 0.5) AS group_survival,
    if(age < 12, 1, 0) AS is_child, if(age > 60, 1, 0) AS is_senior, is_alone
FROM features"""

FEATURES_GROUPED = f"""WITH {ALL_FEATURES_CTE}
SELECT passenger_id, split, survived, pclass, sex, age_by_levels AS age, sibsp, parch, log_fare,
    log_fare_per_person, port_by_mode AS embarked, title_group, deck, ticket_prefix, family_size, ticket_size,
    group_survival, has_cabin, if(age < 14, 1, 0) AS is_child,
    if(age >= 14 AND age < 30, 1, 0) AS is_young_adult, is_alone, small_family, sex_pclass,
    age * pclass AS age_pclass
FROM features"""

FEATURES_CORE = f"""WITH {ALL_FEATURES_CTE}
SELECT passenger_id, split, survived, pclass, sex, log_fare_per_person, title_group, deck, family_size,
    if(age_by_levels < 14, 1, 0) AS is_child, sex_pclass, group_survival
FROM features"""

FEATURES_ANY_OTHER = f"""WITH {ALL_FEATURES_CTE}
SELECT passenger_id, split, survived, pclass, sex, age_by_title AS age, sibsp, parch, log_fare,
    log_fare_per_person, coalesce(port, 'S') AS embarked, title_group, deck, ticket_prefix, family_size,
    ticket_size, has_cabin, if(age < 14, 1, 0) AS is_child, is_alone, small_family, sex_pclass,
    age * pclass AS age_pclass, family_signal, ticket_signal, combined_signal
FROM features JOIN (SELECT passenger_id, embarked AS port FROM passengers) USING (passenger_id)"""

PARSE_NAMES = f"""WITH {PASSENGERS_CTE}
SELECT passenger_id, surname, surname_key, title, title_group,
    CASE WHEN title IN ('Mme', 'Ms', 'Lady', 'Mlle', 'the Countess', 'Dona') THEN 'Miss'
         WHEN title IN ('Don', 'Rev', 'Dr', 'Major', 'Sir', 'Col', 'Capt', 'Jonkheer') THEN 'Mr'
         ELSE title END AS title_basic
FROM passengers"""

COLLAPSE_RARE_PREFIXES = f"""WITH {PASSENGERS_CTE}
SELECT passenger_id, split, raw_prefix, count(survived) OVER (PARTITION BY raw_prefix) AS train_count,
    if(train_count < 5, 'RARE', raw_prefix) AS ticket_prefix
FROM passengers"""

ONE_HOT_ENCODE = f"""WITH {PASSENGERS_CTE},
entries AS (
    SELECT passenger_id, split, unnest([0, 1, 2, 3]) AS feature,
        unnest([sex, embarked, title_group, deck]) AS category
    FROM passengers
),
slots AS (
    SELECT feature, category, (row_number() OVER (ORDER BY feature, category) - 1)::int AS slot
    FROM entries WHERE split = 'train' AND category IS NOT NULL GROUP BY feature, category
)
SELECT passenger_id, split, (SELECT count(*)::int FROM slots) AS width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active
FROM entries LEFT JOIN slots USING (feature, category) GROUP BY passenger_id, split"""

_Z_SCORE_EXPRS = ", ".join(
    f"({name} - avg({name}) OVER fitting) / coalesce(nullif(stddev_pop({name}) OVER fitting, 0), 1) {name}_z"
    for name in ("age", "fare", "family_size")
)

STANDARDIZE_BY_FOLD = f"""WITH {PASSENGERS_CTE}, {FOLD_MEMBERS_CTE}
SELECT passenger_id, repeat_no, fold_no, {_Z_SCORE_EXPRS}
FROM train JOIN fold_members USING (passenger_id)
WINDOW fitting AS (PARTITION BY repeat_no {OTHER_FOLDS_FRAME})"""
