"""A cross-validation dataset that stores each passenger once and is shared by all fits.

Tasks select each fit's rows by fold. The table is sorted by the model inputs, so passengers with identical inputs are
adjacent and can be processed as a single weighted row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kinfold.learning.blocks import Block, find_run_starts
from kinfold.learning.encoding import (
    CategoryIndex,
    Encoder,
    build_encoders,
    compute_quantiles_by_fit,
)
from kinfold.learning.training_set import (
    BlockReader,
    Model,
    TrainingSet,
    create_short_query_session,
    estimate_task_count,
)
from kinfold.operators.features import FeatureSet
from kinfold.operators.folds import FULL_TRAIN_SPLIT, FoldSplit, explode_repeats
from kinfold.operators.scaling import fit_scaler
from kinfold.session import run_concurrently
from kinfold.sources.workspace import materialize

# Sentinel for a null label or fold.
UNKNOWN_CODE = -2
# Aggregating moments over more columns is too wide for code generation and runs several times slower.
COLUMNS_PER_SCAN = 6
# Not model inputs. These columns are passed through so that predictions need no join.
PASSTHROUGH_COLUMNS = ("passenger_id", "split")
# Oversampling factor for the candidate pool of a sample. The pool grows by this factor again if it is too small.
SPARE_DRAWS = 16


class _FitColumnMapping(NamedTuple):
    """One fit's source column for each numeric feature, and its mapping from stored to fit-specific category codes."""

    fit: FoldSplit
    columns: Mapping[str, str]
    codes: Mapping[str, np.ndarray]


@dataclass(frozen=True, kw_only=True)
class CrossValidationSet(TrainingSet):
    """A training set with one row per passenger, labelled or not, and a ``fold_<repeat>`` column per repeat."""

    readings: Broadcast

    @classmethod
    def store(
        cls,
        rows: DataFrame,
        features: FeatureSet,
        splits: Sequence[FoldSplit],
        binned: bool = False,
    ) -> CrossValidationSet:
        """Encode and materialize ``rows``, one per passenger. Numeric features that vary by split must be arrays."""
        spark = rows.sparkSession
        code_cols = [f"{name}_code" for name in features.categorical]
        rows, cols_by_fit = _flatten_numeric_features(rows, features, len(splits))
        numeric_cols = list(
            dict.fromkeys(column for fit_cols in cols_by_fit for column in fit_cols)
        )
        labelled_df = rows.where(F.col("survived").isNotNull())
        num_rows, (categories, code_maps), scaling_stats, quantiles = run_concurrently(
            spark,
            lambda: rows.count(),
            lambda: _index_categories(labelled_df, features, splits),
            lambda: _compute_scaling_stats(labelled_df, numeric_cols, splits),
            lambda: (
                _compute_quantiles(labelled_df, numeric_cols, cols_by_fit, splits)
                if binned
                else {}
            ),
        )
        col_indices = np.array(
            [
                [numeric_cols.index(column) for column in fit_cols]
                for fit_cols in cols_by_fit
            ],
            dtype=np.intp,
        )
        means, stddevs = (
            np.take_along_axis(stat, col_indices, axis=1) for stat in scaling_stats
        )
        encoders = build_encoders(features, means, stddevs, quantiles, categories.sizes)
        mappings = [
            _FitColumnMapping(
                split,
                dict(zip(features.numeric, cols_by_fit[fit])),
                dict(zip(code_cols, code_maps[fit])),
            )
            for fit, split in enumerate(splits)
        ]

        label_and_fold_cols = {"survived": F.col("survived")} | {
            f"fold_{split.repeat}": F.col("folds")[split.repeat] for split in splits
        }
        encoded_df = categories.encode(
            rows.withColumn("fit", F.lit(len(splits)))
        ).select(
            *[name for name in PASSTHROUGH_COLUMNS if name in rows.columns],
            *[
                F.coalesce(column, F.lit(UNKNOWN_CODE)).cast("int").alias(name)
                for name, column in label_and_fold_cols.items()
            ],
            *code_cols,
            *numeric_cols,
        )
        row_hash = F.xxhash64("passenger_id")
        sort_cols = [*code_cols, *numeric_cols, "survived"]
        num_tasks = estimate_task_count(spark, num_rows * len(splits), num_rows)
        sorted_df = encoded_df.repartitionByRange(
            num_tasks, *sort_cols, row_hash
        ).sortWithinPartitions(*sort_cols)
        stored_df = materialize(
            sorted_df, "encoded", create_short_query_session(spark, num_tasks)
        ).withColumn("lot", row_hash)
        broadcast = spark.sparkContext.broadcast
        return cls(
            stored_df,
            features,
            categories,
            broadcast(encoders),
            readings=broadcast(mappings),
        )

    def first_drawn(self, seeds: Sequence[int], sample_size: int) -> Iterator[Block]:
        """Sample up to ``sample_size`` training rows per fit, using its entry in ``seeds``. Empty fits are skipped."""
        fraction = SPARE_DRAWS * sample_size / max(self._blocks()[0].count(), 1)
        while True:
            blocks = list(self._first_among(fraction, seeds, sample_size))
            if fraction >= 1 or sum(map(len, blocks)) == sample_size * len(seeds):
                return iter(blocks)
            fraction *= SPARE_DRAWS

    def score(self, models: Mapping[str, Model], fits_per_seed: int) -> DataFrame:
        """Return ``PASSTHROUGH_COLUMNS``, ``survived``, ``folds`` and probabilities per passenger and ``seed_no``.

        ``refitted_<model>`` comes from the full-training fit, if there is one. ``p_<model>`` averages the other fits,
        which score their held-out rows and, when there is no full-training fit, the unlabelled rows.
        """
        fold_cols = [
            f"fold_{repeat}"
            for repeat in sorted(
                {mapping.fit.repeat for mapping in self.readings.value}
            )
        ]
        passthrough_cols = [
            name for name in PASSTHROUGH_COLUMNS if name in self.rows.columns
        ]
        kinds = sorted(
            {_get_prediction_kind(mapping.fit) for mapping in self.readings.value}
        )
        prob_cols = [f"{kind}_{model}" for kind in kinds for model in models]
        base_df = self.rows.select(*passthrough_cols, "survived", *fold_cols)
        schema = ", ".join(
            [
                *map(" ".join, base_df.dtypes),
                "seed_no int",
                *[f"{name} double" for name in prob_cols],
            ]
        )
        score_fn = partial(
            _score_batches,
            models,
            kinds,
            base_df.columns,
            fits_per_seed,
            self.readings,
            self.shared_encoders,
        )
        scored_df = (
            self.rows.drop("lot")
            .dropna(subset="passenger_id")
            .mapInArrow(score_fn, schema)
        )
        survived, *nullable_folds = (
            F.nullif(F.col(name), F.lit(UNKNOWN_CODE))
            for name in ("survived", *fold_cols)
        )
        return scored_df.select(
            *passthrough_cols,
            survived.alias("survived"),
            F.array(*nullable_folds).alias("folds"),
            "seed_no",
            *prob_cols,
        )

    def _first_among(
        self, fraction: float, seeds: Sequence[int], sample_size: int
    ) -> Iterator[Block]:
        """Yield the rows of :meth:`first_drawn` whose sampling key is in the lowest ``fraction`` of the hash range."""
        draws_by_fit = [
            (mapping.fit.repeat, seed)
            for mapping, seed in zip(self.readings.value, seeds)
        ]
        draws = sorted(set(draws_by_fit))
        max_sample_key = min(int(fraction * 2**64), 2**64 - 1) - 2**63
        exploded_folds = F.posexplode(
            F.array(*[f"fold_{repeat}" for repeat, _ in draws])
        ).alias("draw", "fold")
        sample_key = F.xxhash64(
            "lot", F.lit([seed for _, seed in draws])[F.col("draw")]
        )
        candidates_df = (
            self._blocks()[0]
            .select("*", exploded_folds)
            .withColumn("turn", sample_key)
            .where(F.col("turn") <= max_sample_key)
        )
        # A fit's top N rows are among the top N of its folds. Each task shuffles only its local top N to this window.
        rank = F.row_number().over(Window.partitionBy("draw", "fold").orderBy("turn"))
        top_rows = (
            candidates_df.withColumn("rank", rank)
            .where(F.col("rank") <= sample_size)
            .toArrow()
            .sort_by("turn")
        )
        for partition in _PartitionData.of(
            self.readings, self.shared_encoders, top_rows.to_batches()
        ):
            for fit, draw in enumerate(draws_by_fit):
                is_candidate = partition.is_fitted(fit) & (
                    partition.columns["draw"] == draws.index(draw)
                )
                if is_candidate.any():
                    block = partition.block(
                        fit, is_candidate & (is_candidate.cumsum() <= sample_size)
                    ).without_lots()
                    yield block.take(np.repeat(np.arange(len(block)), block.members))

    def _blocks(self) -> tuple[DataFrame, BlockReader]:
        labelled_df = self.rows.where(F.col("survived") != UNKNOWN_CODE).drop(
            *PASSTHROUGH_COLUMNS
        )
        return labelled_df, partial(
            _read_training_blocks, self.readings, self.shared_encoders
        )


class _PartitionData:
    """The rows of one partition, grouped into runs with identical inputs and label."""

    def __init__(
        self,
        readings: Sequence[_FitColumnMapping],
        encoders: Sequence[Encoder],
        rows: pa.Table,
    ):
        self.readings = readings
        self.encoders = encoders
        self.rows = rows
        self.columns = {
            name: rows[name].to_numpy()
            for name in rows.column_names
            if name not in PASSTHROUGH_COLUMNS
        }
        self.is_labelled = self.columns["survived"] != UNKNOWN_CODE
        key_cols = {
            "survived",
            *readings[0].codes,
            *[name for mapping in readings for name in mapping.columns.values()],
        }
        self.starts = find_run_starts(
            [self.columns[name] for name in key_cols], len(rows)
        )
        self.runs = {name: self.columns[name][self.starts] for name in key_cols}

    @classmethod
    def of(
        cls, readings: Broadcast, encoders: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_PartitionData]:
        """Yield one instance holding all rows in ``batches``, or nothing if there are no rows."""
        if non_empty_batches := list(filter(len, batches)):
            yield cls(
                readings.value, encoders.value, pa.Table.from_batches(non_empty_batches)
            )

    def is_fitted(self, fit: int) -> np.ndarray:
        """Return a mask of the rows that ``fit`` trains on."""
        repeat, fold = self.readings[fit].fit
        folds = self.columns[f"fold_{repeat}"]
        return self.is_labelled & (folds != fold) & (folds != UNKNOWN_CODE)

    def is_scored(self, fit: int) -> np.ndarray:
        """Return a mask of the rows that ``fit`` scores."""
        split = self.readings[fit].fit
        if split == FULL_TRAIN_SPLIT:
            return np.ones_like(self.is_labelled)
        scores_unlabelled = all(
            mapping.fit != FULL_TRAIN_SPLIT for mapping in self.readings
        )
        return np.where(
            self.is_labelled,
            self.columns[f"fold_{split.repeat}"] == split.fold,
            scores_unlabelled,
        )

    def block(self, fit: int, mask: np.ndarray) -> Block:
        """Encode the rows selected by ``mask`` for ``fit``, collapsing each run into one weighted row."""
        mapping = self.readings[fit]
        run_counts = np.add.reduceat(mask, self.starts, dtype=np.int32)
        run_indices = np.flatnonzero(run_counts)
        columns = {
            "survived": self.runs["survived"][run_indices],
            "members": run_counts[run_indices],
        }
        columns |= {
            name: self.runs[column][run_indices]
            for name, column in mapping.columns.items()
        }
        columns |= {
            name: code_map[self.runs[name][run_indices]]
            for name, code_map in mapping.codes.items()
        }
        if "lot" in self.columns:
            columns["lot"] = self.columns["lot"][mask]
        return Block(fit, columns, self.encoders[fit])


def _read_training_blocks(
    readings: Broadcast, encoders: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    for partition in _PartitionData.of(readings, encoders, batches):
        yield from filter(
            len,
            (
                partition.block(fit, partition.is_fitted(fit))
                for fit in range(len(partition.readings))
            ),
        )


def _get_prediction_kind(split: FoldSplit) -> str:
    return "refitted" if split == FULL_TRAIN_SPLIT else "p"


def _score_batches(
    models: Mapping[str, Model],
    kinds: Sequence[str],
    kept: Sequence[str],
    fits_per_seed: int,
    readings: Broadcast,
    encoders: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for partition in _PartitionData.of(readings, encoders, batches):
        num_rows = len(partition.rows)
        for seed_no, fits in groupby(
            range(len(partition.readings)), lambda fit: fit // fits_per_seed
        ):
            counts = {kind: np.zeros(num_rows, dtype=np.int32) for kind in kinds}
            sums = {kind: np.zeros((len(models), num_rows)) for kind in kinds}
            for fit in fits:
                is_scored, kind = partition.is_scored(fit), _get_prediction_kind(
                    partition.readings[fit].fit
                )
                counts[kind] += is_scored
                if block := partition.block(fit, is_scored):
                    row_indices = np.flatnonzero(is_scored)
                    run_indices = np.repeat(np.arange(len(block)), block.members)
                    for total, model in zip(sums[kind], models.values()):
                        total[row_indices] += model(block)[run_indices]
            columns = {name: partition.rows[name] for name in kept} | {
                "seed_no": np.full(num_rows, seed_no, dtype=np.int32)
            }
            for kind, count in counts.items():
                means = sums[kind] / np.maximum(count, 1)
                columns |= {
                    f"{kind}_{name}": pa.array(mean, mask=count == 0)
                    for name, mean in zip(models, means)
                }
            yield from pa.table(columns).filter(sum(counts.values()) > 0).to_batches()


def _flatten_numeric_features(
    rows: DataFrame, features: FeatureSet, num_fits: int
) -> tuple[DataFrame, list[list[str]]]:
    """Return ``rows`` with the numeric features flattened to double columns, and the column names for each fit."""
    flat_cols = {}
    cols_by_fit = [[] for _ in range(num_fits)]
    for name in features.numeric:
        if isinstance(rows.schema[name].dataType, ArrayType):
            feature_cols = {
                f"{name}_{fit}": F.col(name)[fit] for fit in range(num_fits)
            }
        else:
            feature_cols = {name: F.col(name)}
        flat_cols |= {
            column: F.nanvl(value.cast("double"), F.lit(None))
            for column, value in feature_cols.items()
        }
        for fit in range(num_fits):
            cols_by_fit[fit].append(name if name in feature_cols else f"{name}_{fit}")
    return rows.withColumns(flat_cols), cols_by_fit


def _compute_scaling_stats(
    labelled_df: DataFrame, numeric_cols: Sequence[str], splits: Sequence[FoldSplit]
) -> np.ndarray:
    """Compute the means and standard deviations, each with shape (splits, numeric columns)."""
    moments = np.empty((2, len(splits), len(numeric_cols)))
    for start in range(0, len(numeric_cols), COLUMNS_PER_SCAN):
        col_slice = slice(start, start + COLUMNS_PER_SCAN)
        scaler = fit_scaler(labelled_df, numeric_cols[col_slice], splits)
        moments[..., col_slice] = scaler.mean, scaler.deviation
    return moments


def _count_by_fit(
    rows: DataFrame, keys: Sequence[str], splits: Sequence[FoldSplit], *extra_fits: int
) -> DataFrame:
    """Count ``keys`` per fold, and replicate each count for every ``fit`` trained on that fold and for ``extra_fits``."""
    fold_counts_df = materialize(
        explode_repeats(rows).groupBy("repeat_no", "fold_no", *keys).count(), "counts"
    )
    repeat, fold = (
        F.get(F.lit(list(field_values)), "fit") for field_values in zip(*splits)
    )
    exploded_df = fold_counts_df.withColumn(
        "fit", F.explode(F.lit([*range(len(splits)), *extra_fits]))
    )
    return exploded_df.where(
        repeat.isNull() | ((F.col("repeat_no") == repeat) & (F.col("fold_no") != fold))
    )


def _index_categories(
    labelled_df: DataFrame, features: FeatureSet, splits: Sequence[FoldSplit]
) -> tuple[CategoryIndex, np.ndarray]:
    """Index categories per fit, plus a global fit over all labelled rows, and map global codes to each fit's codes."""
    categorical_cols = features.categorical
    global_fit = len(splits)
    counts_df = _count_by_fit(
        labelled_df, categorical_cols, splits, global_fit
    ).withColumn("is_fitted", F.lit(True))
    categories = CategoryIndex.fit(counts_df, categorical_cols, global_fit + 1)
    global_codes_df = (
        categories.codes.where(F.col("fit") == global_fit)
        .drop("fit")
        .withColumnRenamed("code", "stored")
    )
    # Small enough to collect: one row per indicator and fit, comparable to a linear model's coefficients.
    code_pairs_df = categories.codes.join(
        global_codes_df, ["feature_no", "category"]
    ).select("fit", "feature_no", "stored", "code")
    fit, feature_no, global_code, code = map(
        np.asarray, code_pairs_df.toArrow().columns
    )
    code_maps = np.zeros(
        (*categories.sizes.shape, categories.sizes.max(initial=0) + 1), dtype=np.int32
    )
    code_maps[fit, feature_no, global_code] = code
    return categories, code_maps


def _compute_quantiles(
    labelled_df: DataFrame,
    numeric_cols: Sequence[str],
    cols_by_fit: Sequence[Sequence[str]],
    splits: Sequence[FoldSplit],
) -> dict[tuple[int, int], list[float]]:
    values = F.posexplode(F.array(*numeric_cols).cast("array<double>")).alias(
        "feature_no", "value"
    )
    non_null_df = labelled_df.select("folds", values).dropna(subset="value")
    quantiles = compute_quantiles_by_fit(
        _count_by_fit(non_null_df, ["feature_no", "value"], splits)
    )
    return {
        (fit, feature_no): quantiles.get((fit, numeric_cols.index(column)), [])
        for fit, fit_cols in enumerate(cols_by_fit)
        for feature_no, column in enumerate(fit_cols)
    }
