"""NumPy and Arrow helpers for vectorised word- and character-level text processing within a task."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
SPACE_BYTE = ord(" ")
# The 64-bit golden ratio constant and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Split a sequence into balanced slices of at most ``max_weight``, excluding each slice's last element."""
    offsets = counts_to_offsets(weights)
    slice_ids = offsets[:-1] // (offsets[-1] // (offsets[-1] // max_weight + 1) + 1)
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(weights)]
        )
    ]


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into slices of about ``target_bytes`` each, keeping every text whole."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split or merge ``batches`` so that the ``text`` column of each holds about ``target_bytes``."""
    pending = []
    for chunk in (
        batch[row_slice]
        for batch in filter(len, batches)
        for row_slice in slice_by_bytes(batch["text"])
    ):
        if (
            pending
            and sum(batch["text"].nbytes for batch in (*pending, chunk)) > target_bytes
        ):
            yield _drain_batches(pending)
        pending.append(chunk)
    if pending:
        yield _drain_batches(pending)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def range_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the range that each element of :func:`concat_ranges` belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column whose row ``i`` holds the bytes of the next ``counts[i]`` values."""
    return to_binary_array(values.ravel(), values.itemsize * counts_to_offsets(counts))


def unpack_binary_rows(
    column: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Unpack a :func:`pack_binary_rows` column with ``width`` values per row into a matrix, skipping empty rows."""
    data, _ = to_byte_buffer(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(dtype).reshape(-1, width)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an array column whose row ``i`` holds the next ``counts[i]`` elements of ``values``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct column from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WordBuffer:
    """A flat buffer of the words in a batch of texts, split on ASCII whitespace and indexed across the whole batch.

    ``data`` holds each word followed by one space, with word ``i`` starting at ``bounds[i]``. Text ``t`` has
    ``counts[t]`` words, starting at word ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array):
        raw_bytes, offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        is_whitespace = (raw_bytes == SPACE_BYTE) | (
            (raw_bytes >= ord("\t")) & (raw_bytes <= ord("\r"))
        )
        is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
        keep_mask = is_word_end | ~is_whitespace
        self.data = raw_bytes[keep_mask]
        self.bounds = np.concatenate([[0], np.flatnonzero(is_word_end[keep_mask]) + 1])
        self.data[self.bounds[1:] - 1] = SPACE_BYTE
        self.firsts = np.searchsorted(np.flatnonzero(is_word_end), offsets)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def strings(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the bytes of each word span, with every word followed by one space."""
        data = self.data.tobytes()
        return [
            data[start:stop]
            for start, stop in zip(
                self.bounds[starts].tolist(), self.bounds[stops].tolist()
            )
        ]

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word span."""
        prefix_sums, inverse_powers = self._polynomial
        return mixed(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, dtype=np.uint64)
        np.cumsum(
            self._word_hashes()
            * np.cumprod(np.full(len(self), GOLDEN_RATIO_64, dtype=np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(len(self) + 1, pow(GOLDEN_RATIO_64, -1, 2**64), dtype=np.uint64)
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word in eight-byte chunks; most words need a single read."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)
        hashes = mixed(uint64_view[starts] & BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_ids = np.flatnonzero(sizes > 8)
        extra_reads = (sizes[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_reads)
        byte_offsets = 8 * concat_ranges(1, extra_reads)
        tail_chunks = (
            uint64_view[starts[word_ids] + byte_offsets]
            & BYTE_MASKS[np.minimum(sizes[word_ids] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_ids,
            mixed(tail_chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return hashes


class CodePointBuffer:
    """A flat buffer of the lowercased code points that pass ``char_filter``, with one space around each run.

    Text ``t`` is ``points[offsets[t] : offsets[t + 1]]``. A text with no matching characters becomes a single space.
    """

    def __init__(
        self, texts: pa.Array, char_filter: Callable[[np.ndarray], np.ndarray]
    ):
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        char_counts = np.bincount(code_points, minlength=SPACE_BYTE + 1)
        distinct_chars = np.flatnonzero(char_counts).astype(np.uint32).view("U1")
        allowed_chars = distinct_chars[char_filter(distinct_chars)]
        translation_table = np.full(len(char_counts), SPACE_BYTE, dtype=np.uint32)
        translation_table[allowed_chars.view(np.uint32)] = [
            ord(char.lower()[0]) for char in allowed_chars
        ]
        normalized = translation_table[code_points]
        self._starts = counts_to_offsets([len(text) for text in padded])
        keep_mask = (normalized != SPACE_BYTE) | np.roll(normalized != SPACE_BYTE, 1)
        keep_mask[self._starts[:-1]] = True
        self._sources = np.flatnonzero(keep_mask)
        self.points = normalized[self._sources]
        self.offsets = np.searchsorted(self._sources, self._starts)

    def origins(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` in ``points`` back to code point offsets within the original texts indexed by ``texts``."""
        return self._sources[positions] - self._starts[texts] - 1

    def gram_hashes(self, ngram_size: int, num_bits: int) -> np.ndarray:
        """Hash the character n-gram at each position to ``num_bits`` bits. N-grams may cross text boundaries."""
        points = np.pad(self.points, (0, ngram_size))
        hashes = np.zeros(len(self.points), dtype=np.uint32)
        for shift in range(ngram_size):
            hashes += points[shift : shift - ngram_size]
            hashes *= GOLDEN_RATIO_64 >> 32
        return (hashes >> (32 - num_bits)).astype(np.intp)
