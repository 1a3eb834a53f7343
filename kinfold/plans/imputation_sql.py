"""DuckDB SQL equivalents of the jobs in ``imputation``."""

from kinfold.plans.common_sql import IMPUTED_PASSENGERS_CTE, PASSENGERS_CTE

FIT_FILL_MEDIANS = f"""WITH {PASSENGERS_CTE},
medians(feature, grouped_by, pclass, sex, title_group, known, median_value) AS (
    SELECT 'age', 'class_sex_title', pclass, sex, title_group, count(age), median(age) FROM train GROUP BY ALL
    UNION ALL SELECT 'age', 'class_sex', pclass, sex, '*', count(age), median(age) FROM train GROUP BY ALL
    UNION ALL SELECT 'age', 'title', 0, '*', title_group, count(age), median(age) FROM train GROUP BY ALL
    UNION ALL SELECT 'age', 'overall', 0, '*', '*', count(age), median(age) FROM train
    UNION ALL SELECT 'fare', 'class', pclass, '*', '*', count(fare), median(fare) FROM train GROUP BY ALL
    UNION ALL SELECT 'fare', 'overall', 0, '*', '*', count(fare), median(fare) FROM train
)
SELECT * FROM medians WHERE known > 0"""

IMPUTE_AGE_BY_LEVELS = f"""WITH {IMPUTED_PASSENGERS_CTE}
SELECT passenger_id, split, age_by_levels AS age,
    CASE WHEN filled.age IS NOT NULL THEN 'given'
         WHEN class_sex_title_age IS NOT NULL THEN 'class_sex_title'
         WHEN class_sex_age IS NOT NULL THEN 'class_sex'
         WHEN overall_age IS NOT NULL THEN 'overall' ELSE 'none' END AS source
FROM filled"""

IMPUTE_FARE_AND_PORT = f"""WITH {IMPUTED_PASSENGERS_CTE}
SELECT passenger_id, fare_by_class, coalesce(fare, median(fare) OVER ()) AS fare_overall, port_by_mode,
    coalesce(embarked, 'S') AS port_by_constant
FROM filled"""
