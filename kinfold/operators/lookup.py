"""A left join for per-key summaries that stays balanced when a few keys hold most of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1_000
MAX_HOT_KEYS = 10_000


def lookup(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str = "passenger_id",
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per key, to ``rows``. Null keys match nothing.

    Adaptive execution cannot split a skewed join whose other side is a fresh aggregate, so this does.
    Column ``size`` of the summary says how many rows share each key. The largest keys, at most
    ``MAX_HOT_KEYS``, are answered from a broadcast. Their rows, and those with a null key, cross the
    shuffle under a decoy key hashed from ``spread_by``. Any other key holds under ``HOT_KEY_ROWS`` rows
    or at most one ``MAX_HOT_KEYS``-th of all rows, and takes the ordinary join.
    """
    has_key = reduce(operator.and_, [F.col(key).isNotNull() for key in keys])
    # Both branches read the same columns below the same filter, so they share the summary's shuffle.
    hot = summary.where(has_key & (F.col(size) >= HOT_KEY_ROWS)).orderBy(
        F.desc(size), *keys
    )
    rest = summary.where(has_key & (F.col(size) >= 0))

    first, *others = keys
    is_ordinary = has_key & F.col(f"_hot_{size}").isNull()
    decoy = F.hash(spread_by).cast(summary.schema[first].dataType)
    route = F.when(is_ordinary, F.col(first)).otherwise(decoy)
    joined = rows.join(
        F.broadcast(_prefix_columns(hot.limit(MAX_HOT_KEYS), "_hot_")),
        [F.col(key) == F.col(f"_hot_{key}") for key in keys],
        "left",
    ).join(
        _prefix_columns(rest, "_rest_"),
        [
            route == F.col(f"_rest_{first}"),
            *[F.col(key) == F.col(f"_rest_{key}") for key in others],
        ],
        "left",
    )
    found = [
        F.when(is_ordinary, F.col(f"_rest_{name}"))
        .otherwise(F.col(f"_hot_{name}"))
        .alias(name)
        for name in summary.columns
        if name not in keys
    ]
    return joined.select(*rows.columns, *found)


def prune_lookup_table(summary: DataFrame, matters: Column, size: str) -> DataFrame:
    """``summary`` for a :func:`lookup` whose caller treats every key as missing unless ``matters`` holds for it.

    Hot keys stay in any case, so that their rows are still spread. A task hashes its share of what is left,
    one row per key, and its other rows stream past instead of being held for a sort.
    """
    return summary.where(matters | (F.col(size) >= HOT_KEY_ROWS)).hint("shuffle_hash")


def _prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.toDF(*[prefix + name for name in rows.columns])
