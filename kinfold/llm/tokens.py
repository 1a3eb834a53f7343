"""Batch tokenization that encodes each distinct word only once."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kinfold.llm.arrays import (
    SPACE_BYTE,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    counts_to_offsets,
    slice_by_bytes,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Input size per tokenizer call, kept small because the tokenizer's working memory is many times its input.
ENCODE_BATCH_BYTES = 2**16


class BatchTokenizer:
    """Produces the same token ids as the ``tokenizers`` definition ``tokenizer_json``, without special tokens.

    Special token strings are encoded as ordinary text. A byte-level tokenizer never merges across the start of a word
    or the end of its letters, so texts are split into chunks at those boundaries and each distinct chunk is encoded
    once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, but by default the library starts a thread with its own cache for every machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        token_ids = range(self.tokenizer.get_vocab_size())
        self.token_bytes = np.array(
            [len(self.tokenizer.id_to_token(token_id) or "") for token_id in token_ids]
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each successive slice of ``texts`` with its flattened token ids and per-text offsets."""
        slices = slice_by_bytes(texts)
        if not self._is_plain_byte_level():
            yield from (
                (text_slice, *self._encode_whole(texts[text_slice]))
                for text_slice in slices
            )
            return
        chunks, chunk_offsets = zip(
            *[_split_into_chunks(texts[text_slice]) for text_slice in slices]
        )
        chunks = pa.chunked_array(chunks).dictionary_encode().chunks
        ids_by_chunk = self._encode_chunks(chunks[-1].dictionary)
        for text_slice, slice_chunks, slice_offsets in zip(
            slices, chunks, chunk_offsets, strict=True
        ):
            ids = ids_by_chunk.take(slice_chunks.indices)
            yield text_slice, ids.values.to_numpy(), ids.offsets.to_numpy()[
                slice_offsets
            ].astype(np.int64)

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self.tokenizer.pre_tokenizer
        splits_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return (
            splits_words
            and self.tokenizer.normalizer is None
            and all(token.special for token in added_tokens)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids. A chunk that starts a word is encoded with the previous one to save calls."""
        data, offsets = to_byte_buffer(chunks)
        joins_previous = np.append(_mark_word_starts(data, offsets), False)[offsets] & (
            offsets > 0
        )
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[~joins_previous]).view(pa.string())
        )
        return to_list_array(
            ids,
            np.diff(np.searchsorted(counts_to_offsets(self.token_bytes[ids]), offsets)),
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for text_slice in slice_by_bytes(texts, ENCODE_BATCH_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), counts_to_offsets(counts)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of ``texts``, including a trailing empty chunk, and the index of each text's first chunk.

    A chunk begins at the start of a text, at the start of a word, or at an ASCII non-letter after an ASCII letter.
    """
    data, offsets = to_byte_buffer(texts)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.append(
        _mark_word_starts(data, offsets)
        | (np.roll(is_letter, 1) & ~is_letter & (data < 0x80)),
        True,
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, np.append(boundaries, len(data))), np.searchsorted(
        boundaries, offsets
    )


def _mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed, within the same text, by a byte that cannot start whitespace."""
    is_non_whitespace = np.all(
        [
            data > SPACE_BYTE,
            *[data != lead_byte for lead_byte in WHITESPACE_LEAD_BYTES],
        ],
        axis=0,
    )
    is_non_whitespace[offsets[offsets < len(data)]] = False
    return (data == SPACE_BYTE) & np.roll(is_non_whitespace, -1)
