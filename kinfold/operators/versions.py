"""Select the latest version of each record, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ordering columns for deduplicating outcome reports; each passenger's highest-sorting report is kept.
REPORT_ORDER = ("reported_at", "report_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``order_cols``.

    Partial aggregation means each task shuffles only one row per key.
    """
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def filter_newer_records(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that are newer, by ``order_cols``, than the stored row with the same key.

    The stored row is included as the struct column ``stored``. Nulls sort first, so a row whose key is not
    stored yet counts as newer.
    """
    stored_versions = stored_df.select(
        *keys, F.struct(*stored_df.columns).alias("stored")
    )
    is_newer = F.struct(*order_cols) > F.struct(
        *[F.col("stored")[name].alias(name) for name in order_cols]
    )
    return stored_versions.join(incoming_df, list(keys), "right").where(is_newer)


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each passenger's latest report with a non-null outcome."""
    return get_latest_per_key(
        reports.where(F.col("survived").isNotNull()), ["passenger_id"], REPORT_ORDER
    )
