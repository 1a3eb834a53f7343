"""DuckDB SQL equivalents of the jobs in ``ingestion``."""

from kinfold.plans.common_sql import OUTCOMES_CTE, PASSENGERS_CTE
from kinfold.sources.schemas import PASSENGER_FIELDS

_TYPED_FIELD_EXPRS = ", ".join(
    f"try_cast(if(status = 'ok', f[{position}], NULL) AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(PASSENGER_FIELDS.items(), start=1)
)

MANIFEST_RECORDS_CTE = rf"""
cut AS (
    SELECT DISTINCT *, if(starts_with(file_name, 'train'), 'train', 'test') AS split,
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM manifest_lines WHERE line_no <> 1 AND raw_line <> ''
),
unquoted AS (
    SELECT *, [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS texts,
        if(split = 'train', texts, texts[:1] || [NULL] || texts[2:]) AS f
    FROM cut
),
checked AS (
    SELECT *, CASE
        WHEN array_to_string(pieces, ',') IS DISTINCT FROM raw_line OR len(f) <> 12 THEN 'shape'
        WHEN list_bool_or([NOT regexp_full_match(x, '-?\d+') FOR x IN list_select(f, [1, 2, 3, 7, 8])])
            OR list_bool_or([NOT regexp_full_match(x, '-?(\d+\.?\d*|\.\d+)') FOR x IN [f[6], f[10]]])
            OR (f[1] IS NOT NULL AND try_cast(f[1] AS bigint) IS NULL)
            OR list_bool_or([x IS NOT NULL AND try_cast(x AS int) IS NULL FOR x IN [f[2], f[3], f[7], f[8]]])
            THEN 'type'
        WHEN list_count(list_select(f, [1, 3, 4, 5, 7, 8, 9])) < 7 OR (split = 'train' AND f[2] IS NULL)
            OR list_min([try_cast(x AS double) FOR x IN list_select(f, [1, 2, 3, 6, 7, 8, 10])]) < 0
            OR try_cast(f[3] AS int) NOT IN (1, 2, 3) OR try_cast(f[2] AS int) > 1
            THEN 'value'
        ELSE 'ok' END AS status
    FROM unquoted
),
manifest AS (SELECT file_name, line_no, exported_at, split, status, {_TYPED_FIELD_EXPRS} FROM checked)"""

INGEST_MANIFEST_CSV = (
    f"WITH {MANIFEST_RECORDS_CTE} SELECT * EXCLUDE (exported_at) FROM manifest"
)

MERGE_LATE_OUTCOMES = f"""WITH {PASSENGERS_CTE}, {OUTCOMES_CTE}
SELECT p.passenger_id, coalesce(survived, outcome) AS survived,
    CASE WHEN split = 'train' THEN 'train' WHEN outcome IS NULL THEN 'none' ELSE 'report' END AS label_source,
    report_id, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM passengers p LEFT JOIN outcomes ON outcomes.passenger_id = p.passenger_id AND split = 'test'"""
