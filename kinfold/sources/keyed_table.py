"""Merge-on-read upserts on plain Parquet: each batch writes its changed rows, and reads take the latest per key."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinfold.operators.versions import get_latest_per_key
from kinfold.sources import files

# Batch ID of the initial load; streaming batch IDs start at 0.
INITIAL_BATCH = -1
# Compact a bucket into a new snapshot after this many change batches, which bounds how many a read must merge.
BATCHES_PER_SNAPSHOT = 24
# Target bucket size for the initial load. A key lookup reads one bucket.
ROWS_PER_BUCKET = 250_000
COMMIT_KINDS = ("snapshots", "changes")


class KeyedTable:
    """A hash-bucketed table with one current row per key. A batch touches only the buckets that contain its keys.

    Each bucket consists of a snapshot plus later change batches, stored under ``<kind>/batch=<n>/bucket=<m>``. A batch
    becomes visible once it is fully written, and rewriting it overwrites it. Replaying a batch after a restart is
    therefore idempotent, provided it is derived from the state *before* that batch.

    The number of ``buckets`` is fixed by the first write; :meth:`initialize` increases it to fit the initial load.

    The schema may include an ``origin`` column, set to 'kept' in the initial rows. Batches omit it: it is derived on
    read as 'replaced' if a changed row overwrote an initial row and 'inserted' otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        buckets: int = 1,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.buckets = max(self._numbered(folder, "_buckets"), default=buckets)
        self._refresh()

    @classmethod
    def of(cls, df: DataFrame, folder: str, keys: Sequence[str]) -> "KeyedTable":
        """Create a static lookup table from ``df``, written once so that each batch can look up only its own keys."""
        table = cls(df.sparkSession, folder, df.schema.toNullable().toDDL(), keys)
        table.initialize(df)
        return table

    def initialize(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless the table already has a committed batch."""
        if self.next_batch() == INITIAL_BATCH:
            self.buckets = max(self.buckets, math.ceil(df.count() / ROWS_PER_BUCKET))
            self._write(df, "snapshots", INITIAL_BATCH)

    def next_batch(self) -> int:
        """Return the batch ID that follows the last committed batch."""
        self._refresh()
        return (
            max(
                (batch for kind in COMMIT_KINDS for batch in self._written[kind]),
                default=INITIAL_BATCH - 1,
            )
            + 1
        )

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the rows as written."""
        changed_buckets = self._write(df, "changes", batch)
        _, changes = self._parts(math.inf, changed_buckets)
        if to_compact := [
            bucket
            for bucket, batches in changes.items()
            if len(batches) >= BATCHES_PER_SNAPSHOT
        ]:
            self._write(
                self._merged(
                    *map(self._load, COMMIT_KINDS, self._parts(math.inf, to_compact))
                ),
                "snapshots",
                batch,
            )
        return self._load("changes", dict.fromkeys(changed_buckets, [batch])).drop(
            "batch"
        )

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        self._refresh()
        return self._merged(
            *map(self._load, COMMIT_KINDS, self._parts(math.inf, range(self.buckets)))
        )

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``."""
        return self.before(math.inf, lookup_df)

    def before(
        self, batch: float, lookup_df: DataFrame, changed_only: bool = False
    ) -> DataFrame:
        """Return the rows for the keys in ``lookup_df`` as of just before ``batch``.

        Buckets without any of those keys are pruned before file listing. For a table with an ``origin`` column,
        ``changed_only`` drops that column and excludes the initial rows without reading the initial snapshot.
        """
        keys_df = lookup_df.select(*self.keys)
        start_batch = INITIAL_BATCH + 1 if changed_only else INITIAL_BATCH
        buckets = self._buckets_of(keys_df) if batch > start_batch else []
        dfs = map(self._load, COMMIT_KINDS, self._parts(batch, buckets, start_batch))
        if changed_only:
            dfs = [
                df.where(~F.col("origin").eqNullSafe("kept")).drop("origin")
                for df in dfs
            ]
        return self._merged(
            *[df.join(keys_df.distinct(), self.keys, "left_semi") for df in dfs]
        )

    def superseded(self) -> list[str]:
        """Return the directories a retention job can delete because even replaying the last batch won't read them."""
        snapshots, _ = self._parts(self.next_batch() - 1, range(self.buckets))
        return [
            f"{self._path(kind, batch)}/bucket={bucket}"
            for kind in COMMIT_KINDS
            for batch, buckets in self._written[kind].items()
            for bucket in buckets & snapshots.keys()
            if batch < snapshots[bucket][0] + (kind == "changes")
        ]

    def _refresh(self) -> None:
        """Reload the cached bucket listing of each committed batch. Micro-batches skip this and update it on write."""
        self._written = {
            kind: {
                batch: set(self._numbered(self._path(kind, batch), "bucket"))
                for batch in self._numbered(f"{self.folder}/{kind}", "batch")
                if files.exists(self.spark, f"{self._path(kind, batch)}/_SUCCESS")
            }
            for kind in COMMIT_KINDS
        }

    def _bucket(self) -> Column:
        schema = self.spark.read.schema(self.schema).parquet().schema
        return F.pmod(
            F.xxhash64(*[F.col(key).cast(schema[key].dataType) for key in self.keys]),
            F.lit(self.buckets),
        )

    def _buckets_of(self, keys_df: DataFrame) -> list[int]:
        return (
            keys_df.agg(F.collect_set(self._bucket())).first()[0]
            if self.buckets > 1
            else [0]
        )

    def _parts(
        self, end_batch: float, buckets: Iterable[int], start_batch: int = INITIAL_BATCH
    ) -> tuple[dict[int, list[int]], dict[int, list[int]]]:
        """Return each bucket's latest snapshot, if any, and later change batches in ``[start_batch, end_batch)``."""
        pending_buckets = set(buckets)
        snapshots = {}
        changes = defaultdict(list)
        batches = {
            batch
            for kind in COMMIT_KINDS
            for batch in self._written[kind]
            if start_batch <= batch < end_batch
        }
        for batch in sorted(batches, reverse=True):
            snapshot_buckets = pending_buckets & self._written["snapshots"].get(
                batch, set()
            )
            snapshots |= dict.fromkeys(snapshot_buckets, [batch])
            pending_buckets -= snapshot_buckets
            for bucket in pending_buckets & self._written["changes"].get(batch, set()):
                changes[bucket].append(batch)
        return snapshots, changes

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys = changes_df.select(*self.keys)
        if "origin" in snapshot_df.columns:
            if not _is_broadcastable(changed_keys):
                return self._merged_in_one_pass(snapshot_df, changes_df).drop("batch")
            replaced_df = snapshot_df.where(_existed_before_batch()).join(
                changed_keys, self.keys, "left_semi"
            )
            origins_df = (
                replaced_df.select(*self.keys)
                .distinct()
                .withColumn("origin", F.lit("replaced"))
            )
            changes_df = (
                changes_df.drop("origin")
                .join(origins_df, self.keys, "left")
                .fillna({"origin": "inserted"})
            )
        unchanged_df = snapshot_df.join(changed_keys, self.keys, "left_anti")
        return unchanged_df.unionByName(
            get_latest_per_key(changes_df, self.keys, ["batch"])
        ).drop("batch")

    def _merged_in_one_pass(
        self, snapshot_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        """Compute the current rows and their ``origin`` in one full outer join, for when a shuffle is unavoidable."""
        # Use at least one partition per input file so that partition size does not grow with the table.
        num_partitions = max(
            len(snapshot_df.inputFiles()),
            len(changes_df.inputFiles()),
            self.spark.sparkContext.defaultParallelism,
        )
        snapshot_df, changes_df = (
            df.repartition(num_partitions, *self.keys)
            for df in (snapshot_df, changes_df)
        )
        value_cols = [name for name in snapshot_df.columns if name not in self.keys]
        latest_df = get_latest_per_key(changes_df, self.keys, ["batch"]).select(
            *self.keys, F.struct(*value_cols).alias("change")
        )
        # If the initial rows contain duplicates of a key, a single change replaces all of them.
        ranked_df = snapshot_df.withColumn(
            "copy_no",
            F.row_number().over(Window.partitionBy(*self.keys).orderBy(*self.keys)),
        )
        is_unchanged = F.col("change").isNull()
        joined_df = ranked_df.join(latest_df, self.keys, "full").where(
            is_unchanged | (F.zeroifnull("copy_no") <= 1)
        )
        updates = {name: F.col("change")[name] for name in value_cols}
        updates["origin"] = F.when(_existed_before_batch(), "replaced").otherwise(
            "inserted"
        )
        merged_cols = [
            F.when(is_unchanged, F.col(name)).otherwise(value).alias(name)
            for name, value in updates.items()
        ]
        return joined_df.select(*self.keys, *merged_cols)

    def _numbered(self, directory: str, prefix: str) -> list[int]:
        names = files.children(self.spark, directory)
        return [
            int(name.removeprefix(f"{prefix}="))
            for name in names
            if name.startswith(f"{prefix}=")
        ]

    def _path(self, kind: str, batch: int) -> str:
        return f"{self.folder}/{kind}/batch={batch}"

    def _write(self, df: DataFrame, kind: str, batch: int) -> set[int]:
        """Write ``df`` partitioned by bucket and sorted by key, and return the IDs of the buckets written."""
        path = self._path(kind, batch)
        files.touch(self.spark, f"{self.folder}/_buckets={self.buckets}")
        bucketed_df = df.to(
            self.spark.read.schema(self.schema).parquet().schema
        ).withColumn("bucket", self._bucket())
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        sorted_df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy="bucket"
        )
        # Write the _SUCCESS marker explicitly because some clusters disable Spark's own.
        files.touch(self.spark, f"{path}/_SUCCESS")
        self._written[kind][batch] = set(self._numbered(path, "bucket"))
        return self._written[kind][batch]

    def _load(self, kind: str, partitions: dict[int, list[int]]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        paths = [
            f"{self._path(kind, batch)}/bucket={bucket}"
            for bucket, batches in partitions.items()
            for batch in batches
        ]
        if not paths:
            return reader.parquet().where(F.lit(False))
        return (
            reader.option("basePath", f"{self.folder}/{kind}")
            .parquet(*paths)
            .drop("bucket")
        )


def _existed_before_batch() -> Column:
    return F.col("origin").isin("kept", "replaced")


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether plan statistics estimate ``df`` to be empty or small enough to broadcast. Reads no data."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max(
        threshold, 0
    )
