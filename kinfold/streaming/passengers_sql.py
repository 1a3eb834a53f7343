"""DuckDB reference queries that compute the final results of the ``passengers`` jobs over the full input."""

from kinfold.plans.common_sql import PASSENGERS_CTE, EQUAL_VOTE_EXPR
from kinfold.plans.ingestion_sql import MANIFEST_RECORDS_CTE

_PASSENGER_COLUMNS = (
    "survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin, embarked"
)

STREAM_MANIFEST_UPSERT = f"""WITH {PASSENGERS_CTE}, {MANIFEST_RECORDS_CTE},
winners AS (
    SELECT * FROM manifest WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY exported_at DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT passenger_id, split, 'kept' AS origin, {_PASSENGER_COLUMNS} FROM passengers ANTI JOIN winners USING (passenger_id)
UNION ALL
SELECT passenger_id, split, if(passenger_id IN (SELECT passenger_id FROM passengers), 'replaced', 'inserted'),
    {_PASSENGER_COLUMNS}
FROM winners"""

STREAM_SCORE_PASSENGERS = f"""WITH {PASSENGERS_CTE},
scored AS (
    SELECT passenger_id, {EQUAL_VOTE_EXPR} AS prob, (prob >= 0.5)::int AS model_pred,
        by_title_or_age AND model_pred IS NOT DISTINCT FROM 1 AND ticket IN (
            SELECT ticket FROM train WHERE by_title_or_age GROUP BY ticket HAVING max(survived) = 0
        ) AS corrected
    FROM test LEFT JOIN test_scores USING (passenger_id)
)
SELECT passenger_id, prob, model_pred, if(corrected, 0, model_pred) AS survived, corrected FROM scored"""
