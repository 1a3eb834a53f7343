"""Columnar blocks that expose a task's rows as NumPy arrays, grouped by fit."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinfold.learning.encoding import Encoder

# Sized so that a chunk of sampling keys stays in the CPU cache during sampling.
SAMPLING_KEYS_PER_CHUNK = 32_768
# At or above this many sampling keys per row, a per-row reduction is faster than a cumulative sum.
MIN_LONG_RUN_LENGTH = 12


class Block:
    """Encoded rows for one fit. Each derived view requires only the columns it reads.

    The ``members`` column is the number of passengers a row represents (one if the column is absent).
    The ``lot`` column holds one sampling key per passenger.
    """

    def __init__(self, fit: int, columns: Mapping[str, np.ndarray], encoder: Encoder):
        self.fit = fit
        self.columns = columns
        self.encoder = encoder

    def __len__(self) -> int:
        return len(
            next(column for name, column in self.columns.items() if name != "lot")
        )

    def __getitem__(self, column: str) -> np.ndarray:
        return self.columns[column]

    @cached_property
    def numbers(self) -> np.ndarray:
        """The standardized numeric features, with shape (features, rows). Nulls are imputed with the mean."""
        raw = np.array([self[name] for name in self.encoder.features.numeric]).reshape(
            -1, len(self)
        )
        return np.nan_to_num(
            (raw - self.encoder.mean[:, None]) / self.encoder.deviation[:, None]
        )

    @cached_property
    def regressors(self) -> np.ndarray:
        """The design matrix: an intercept row of ones stacked on top of ``numbers``."""
        return np.vstack([np.ones(len(self)), self.numbers])

    @cached_property
    def members(self) -> np.ndarray:
        """The number of passengers each row represents."""
        return (
            self["members"]
            if "members" in self.columns
            else np.ones(len(self), dtype=np.int32)
        )

    @cached_property
    def code_runs(self) -> np.ndarray:
        """The start index of each run of consecutive rows with equal ``codes``."""
        return find_run_starts(self.codes, len(self))

    @cached_property
    def codes(self) -> list[np.ndarray]:
        """The category codes of each categorical feature."""
        return [self[f"{name}_code"] for name in self.encoder.features.categorical]

    def bins(self) -> dict[str, np.ndarray]:
        """Return the ``<feature>_bin`` columns: the number of cut points below each value. Nulls go in bin 0."""
        bin_cols = [f"{name}_bin" for name in self.encoder.features.numeric]
        if set(bin_cols) <= self.columns.keys():
            return {name: self[name] for name in bin_cols}
        return {
            f"{name}_bin": (self[name] > cuts[:, None]).sum(axis=0, dtype=np.int8)
            for name, cuts in zip(self.encoder.features.numeric, self.encoder.cuts)
        }

    def draw(self, *seed: int) -> np.ndarray:
        """Return a value in [0, 1] per passenger, hashed from ``seed`` and their ID so retries are deterministic."""
        return (self["lot"].view(np.uint64) * get_seed_multiplier(seed)) * 2.0**-64

    def drawn(self, fraction: float, *seed: int) -> np.ndarray:
        """Count the sampled passengers in each row: those whose :meth:`draw` value is at most ``fraction``."""
        return (
            self.members
            if fraction >= 1
            else self.tally(lambda bits: bits <= np.uint64(fraction * 2.0**64), *seed)
        )

    def tally(
        self, count_fn: Callable[[np.ndarray], np.ndarray], *seed: int
    ) -> np.ndarray:
        """Apply ``count_fn`` to each passenger's 64-bit :meth:`draw` hash and sum the sample counts per row."""
        totals = np.zeros(len(self), dtype=np.int32)
        multiplier = get_seed_multiplier(seed)
        for keys, rows, last_offsets in self._passes:
            if len(keys) >= MIN_LONG_RUN_LENGTH * len(last_offsets):
                totals[rows] += np.add.reduceat(
                    count_fn(keys * multiplier),
                    np.append(0, last_offsets[:-1] + 1),
                    dtype=np.int32,
                )
            else:
                cumulative = np.cumsum(count_fn(keys * multiplier), dtype=np.int32)[
                    last_offsets
                ]
                totals[rows] += cumulative
                totals[rows][1:] -= cumulative[:-1]
        return totals.astype(np.min_scalar_type(totals.max(initial=0)))

    @cached_property
    def cells(self) -> tuple[Block, np.ndarray]:
        """A block deduplicated on bins and codes, and the index of each original row in that block."""
        binned = self.binned()
        _, first_indices, inverse = np.unique(
            encode_composite_key(binned.values()),
            return_index=True,
            return_inverse=True,
        )
        return Block(self.fit, binned, self.encoder).take(first_indices), inverse

    def pooled(self) -> Block:
        """Aggregate the passengers into one row per distinct combination of label, bins and codes."""
        key_columns = {"survived": self["survived"].astype(np.int32), **self.binned()}
        composite_key = encode_composite_key(key_columns.values())
        order = np.argsort(composite_key)
        starts = find_run_starts([composite_key[order]], len(self))
        columns = {name: column[order[starts]] for name, column in key_columns.items()}
        counts = np.add.reduceat(self.members[order], starts, dtype=np.int32)
        return Block(
            self.fit,
            columns | {"members": counts, "lot": self._lots_of(order)},
            self.encoder,
        )

    def without_lots(self) -> Block:
        """Return this block without the sampling key column ``lot``."""
        return Block(
            self.fit,
            {name: self[name] for name in self.columns if name != "lot"},
            self.encoder,
        )

    def take(self, indices: np.ndarray | slice) -> Block:
        """Select the rows at ``indices``, along with their passengers' sampling keys."""
        columns = {
            name: self._lots_of(indices) if name == "lot" else self[name][indices]
            for name in self.columns
        }
        return Block(self.fit, columns, self.encoder)

    def parts(self, chunk_size: int) -> Iterator[Block]:
        """Split this block into chunks of at most ``chunk_size`` rows."""
        return (
            self.take(slice(start, start + chunk_size))
            for start in range(0, len(self), chunk_size)
        )

    def binned(self) -> dict[str, np.ndarray]:
        """Return the columns that trees split on: the category codes and the :meth:`bins`."""
        return {
            f"{name}_code": self[f"{name}_code"]
            for name in self.encoder.features.categorical
        } | self.bins()

    def _lots_of(self, indices: np.ndarray | slice) -> np.ndarray:
        counts = self.members[indices]
        return self["lot"][
            np.repeat(self._ends[indices] - counts.cumsum(), counts)
            + np.arange(counts.sum())
        ]

    @cached_property
    def _ends(self) -> np.ndarray:
        return self.members.cumsum()

    @cached_property
    def _passes(self) -> list[tuple[np.ndarray, slice, np.ndarray]]:
        """Chunks of sampling keys, each with the rows it spans and the offset of each row's last key in the chunk."""
        chunks = []
        for start in range(0, len(self["lot"]), SAMPLING_KEYS_PER_CHUNK):
            keys = self["lot"][start : start + SAMPLING_KEYS_PER_CHUNK].view(np.uint64)
            first_row, last_row = np.searchsorted(
                self._ends, [start, start + len(keys) - 1], "right"
            )
            rows = slice(first_row, last_row + 1)
            chunks.append(
                (keys, rows, np.minimum(self._ends[rows] - start, len(keys)) - 1)
            )
        return chunks


def get_seed_multiplier(seed: Sequence[int]) -> np.uint64:
    """Return the odd multiplier that hashes a passenger's sampling key to random bits for ``seed``."""
    return np.random.default_rng(seed).integers(2**64, dtype=np.uint64) | np.uint64(1)


def find_run_starts(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are bitwise equal in all ``columns``."""
    is_run_start = np.arange(num_rows) == 0
    for column in columns:
        bits = column.view(f"u{column.itemsize}")
        is_run_start[1:] |= bits[1:] != bits[:-1]
    return np.flatnonzero(is_run_start)


def blocks_of(
    batches: Iterable[pa.RecordBatch], encoders: Sequence[Encoder]
) -> Iterator[Block]:
    """Yield one block per fit. ``batches`` must be sorted by fit and contain scalar, array or binary columns."""
    for fit, fit_batches in groupby(
        _split_batches_by_fit(batches), key=lambda batch: batch["fit"][0].as_py()
    ):
        table = pa.Table.from_batches(fit_batches).drop_columns("fit")
        yield Block(
            fit,
            {name: _column_to_numpy(table[name]) for name in table.column_names},
            encoders[fit],
        )


def serialize_array(values: np.ndarray) -> bytes:
    """Serialize ``values`` for a binary column: the raw bytes, then the storage and original dtype character codes.

    Non-negative integer arrays are downcast to the smallest dtype that fits their maximum.
    """
    can_downcast = values.dtype.kind in "iu" and values.min(initial=0) >= 0
    stored = (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        if can_downcast
        else values
    )
    return stored.tobytes() + (stored.dtype.char + values.dtype.char).encode()


def _column_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        buffers = [value.as_buffer() for value in column]
        original_dtype = np.result_type(*{chr(buffer[-1]) for buffer in buffers})
        arrays = [np.frombuffer(buffer[:-2], chr(buffer[-2])) for buffer in buffers]
        return np.concatenate(arrays, dtype=original_dtype, casting="unsafe")
    return (
        pc.list_flatten(column) if pa.types.is_list(column.type) else column
    ).to_numpy()


def _split_batches_by_fit(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["fit"].to_numpy())) + 1
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )


def encode_composite_key(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode non-negative ``columns`` as one integer key per row. Keys match if and only if all columns match."""
    key, cardinality = 0, 1
    for column in columns:
        radix = int(column.max()) + 1
        if cardinality * radix >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
            cardinality = len(column)
        key = key * radix + column.astype(np.int64)
        cardinality = cardinality * radix
    return key
