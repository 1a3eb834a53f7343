"""The shared checkpoint directory where jobs store intermediate tables and, by default, their outputs."""

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kinfold.sources import files

_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_INTERMEDIATE_TABLES: ContextVar[list[DataFrame]] = ContextVar("steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinfold-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/kinfold/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate its lineage. Unlike :func:`materialize`, this preserves partitioning."""
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, name: str, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate
    size statistics, so a later join broadcasts the table only if it really is small. The files are kept until
    they are released or the application ends. If ``reader`` is given, the result belongs to that session.
    """
    spark = rows.sparkSession
    scratch_dir = make_unique_path(spark, "scratch")
    cleanup = files.create_temp_dir(spark, scratch_dir)
    rows.write.parquet(f"{scratch_dir}/{name}")
    materialized_df = (
        (reader or spark).read.schema(rows.schema).parquet(f"{scratch_dir}/{name}")
    )
    _CLEANUP_CALLBACKS[materialized_df] = cleanup
    _INTERMEDIATE_TABLES.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _CLEANUP_CALLBACKS.pop(df, None):
            cleanup()


def materialize_with_cleanup(build_fn: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialize the result of ``build_fn`` and release the intermediate tables it materialized."""
    intermediate_dfs = []
    token = _INTERMEDIATE_TABLES.set(intermediate_dfs)
    try:
        df = build_fn()
    finally:
        _INTERMEDIATE_TABLES.reset(token)
    materialized_df = materialize(df, name)
    release(*intermediate_dfs)
    return materialized_df
