"""Vectorized tokenization of text batches. Words are delimited by ASCII whitespace."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crosstick.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    to_byte_buffers,
    mix64,
    owners,
    concat_ranges,
)

_SHORT_WORD_BYTES = 32
_WINDOW_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Words:
    """A tokenized batch of texts.

    Words are indexed across the batch, and ``bounds`` holds each text's word offsets. Word i is
    ``data[starts[i]:ends[i]]``. If ``lower`` is set, ASCII letters are lowercased first.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.text_bounds = to_byte_buffers(
            pc.ascii_lower(texts) if lower else texts
        )
        self._inside = ~is_space(self.data)
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._inside[1:] != self._inside[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return owners(self.bounds)

    @cached_property
    def strings(self) -> pa.Array:
        return to_string_array(
            self.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        """Dictionary-encoded word IDs, unique per distinct word and valid only within this batch."""
        return self.coded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        lengths = self.ends - self.starts
        chunks = sliding_uint64(self.data)
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        hashes = mix64(
            (chunks[self.starts] & masks[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _WINDOW_HASH_FACTOR
        )
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = np.flatnonzero(lengths > offset)
            chunk = (
                chunks[self.starts[remaining] + offset]
                & masks[np.minimum(lengths[remaining] - offset, 8)]
            )
            hashes[remaining] = mix64(hashes[remaining] ^ chunk)
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def joined(self) -> pa.Array:
        """Return each text's words joined by single spaces."""
        return pc.binary_join(to_list_array(self.strings, self.bounds), " ")

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given word spans as space-separated strings."""
        return pc.binary_join(
            to_list_array(
                self.strings.take(concat_ranges(starts, lengths)),
                lengths_to_offsets(lengths),
            ),
            " ",
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes.copy()
        for offset in range(1, width):
            hashes *= _WINDOW_HASH_FACTOR
            hashes += self._ahead(self.hashes, offset)
        return mix64(hashes)

    def window_ids(self, width: int) -> np.ndarray:
        """Like ``window_hashes``, but return compact, collision-free IDs that are batch-local, as in ``ids``."""
        ids = self.ids.astype(np.int64) + 1
        current_width = 1
        while current_width < width:
            offset = min(current_width, width - current_width)
            ids = pd.factorize(ids * (len(ids) + 1) + self._ahead(ids, offset))[0] + 1
            current_width += offset
        return ids

    def _ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words after each word, or zero past the end of its text."""
        shifted = np.roll(values, -offset)
        tail_lengths = np.minimum(self.counts, offset)
        shifted[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = 0
        return shifted
