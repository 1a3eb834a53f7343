"""DuckDB reference queries that compute the final results of the ``monitoring`` jobs over the full input."""

from kinfold.plans.common_sql import FIT_SCORES_CTE, PREDICTIONS_CTE
from kinfold.plans.ingestion_sql import MERGE_LATE_OUTCOMES

STREAM_TICKET_EVIDENCE = f"""
SELECT ticket, count(*) AS labelled, count(report_id) AS reported, sum(survived)::bigint AS survivors,
    avg(survived) AS survival_rate,
    CASE survival_rate WHEN 0 THEN 'all_died' WHEN 1 THEN 'all_survived' ELSE 'mixed' END AS verdict
FROM ({MERGE_LATE_OUTCOMES}) WHERE survived IS NOT NULL GROUP BY ticket"""

STREAM_CV_PROGRESS = f"""WITH {FIT_SCORES_CTE}
SELECT run_no, model, sum(fits)::bigint AS scores, count(*) AS passengers,
    count(*) FILTER ((prob >= 0.5)::int = survived) AS correct, correct / passengers AS accuracy
FROM run_means JOIN train_passengers USING (passenger_id) GROUP BY run_no, model"""

STREAM_DAILY_ACCURACY = f"""WITH {PREDICTIONS_CTE}
SELECT submission, make_timestamp(epoch_us(reported_at))::date AS report_date, count(*) AS reports,
    count(*) FILTER (original = survived) AS correct, correct / reports AS accuracy
FROM (SELECT DISTINCT * FROM outcome_reports WHERE survived IS NOT NULL) JOIN predictions USING (passenger_id)
GROUP BY submission, report_date"""
