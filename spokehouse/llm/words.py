"""Tokenize batches of texts into flat arrays and fingerprint their word n-grams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The odd 64-bit golden ratio constant from Fibonacci hashing, which mixes bits evenly under multiplication.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list for each pair of consecutive offsets into ``items``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def extend_fingerprints(
    fingerprints: np.ndarray, next_fingerprints: np.ndarray
) -> np.ndarray:
    """Combine each sequence's fingerprint with the fingerprint of the item appended to it."""
    mixed = fingerprints * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += next_fingerprints
    return mixed


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace: spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, token_lists: pa.Array) -> TokenizedTexts:
        """Build from one list of tokens per text, dropping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]

    def windows(
        self, size: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints of all n-grams of ``size`` words, in order, and the n-gram count of each text.

        With ``keep_short``, a non-empty text with fewer than ``size`` words yields a single n-gram of all its words.
        """
        word_hashes = self.fingerprints
        lengths = self.counts
        if keep_short:
            padding = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
            word_hashes = np.insert(
                word_hashes, np.repeat(self.offsets[1:], padding), 0
            )
            lengths = lengths + padding
        fingerprints, span = word_hashes, 1
        while span < size:
            shift = min(span, size - span)
            fingerprints = extend_fingerprints(
                fingerprints[:-shift], fingerprints[shift:]
            )
            span = span + shift
        counts = np.maximum(lengths - size + 1, 0)
        return (
            fingerprints[ranges(lengths_to_offsets(lengths)[:-1], counts)].view(
                np.int64
            ),
            counts,
        )
