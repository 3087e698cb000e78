"""Splitting whole Arrow batches of texts into words, with a few passes over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the ASCII codes in ``ranges`` (both ends included)."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts of ``column`` take about ``size`` bytes. One text is never cut."""
    held, held_bytes = [], 0
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total = held_bytes + np.cumsum(lengths, dtype=np.int64)
        ends = np.flatnonzero(np.diff(total // size, prepend=0)) + 1
        for start, end in zip([0, *ends], ends):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)]).combine_chunks().to_batches()[0]
            held = []
            pa.default_memory_pool().release_unused()
        start = ends[-1] if len(ends) else 0
        if start < len(batch):
            held.append(batch.slice(start))
        held_bytes = int(total[-1] % size) if len(total) else held_bytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def joined(left: pa.Array, right: pa.Array | str, separator: str) -> pa.Array:
    """Each ``left``, the separator and ``right``, as large strings."""
    fixed = pa.scalar(right, pa.large_string()) if isinstance(right, str) else right
    return pc.binary_join_element_wise(left, fixed, pa.scalar(separator, pa.large_string()))


class Words:
    """The words of a column of texts: runs of bytes outside ``separators``, which holds the line feed.
    Bytes above 127 must not be separators, so that characters stay whole. A-Z are lower-cased.

    ``data`` has all words, each followed by a space; word i lies between ``at[i]`` and ``at[i + 1]``.
    ``text`` is the row each word comes from, and ``start`` its place in ``source``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray):
        ended = joined(pc.fill_null(texts.cast(pa.large_string()), ""), "", "\n")
        offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
        self.source = np.frombuffer(ended.buffers()[2] or b"", np.uint8)[:offsets[-1]]
        inside = ~separators[self.source]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        self.start = np.flatnonzero(first)
        after = ~inside
        after[1:] &= inside[:-1]
        after[:1] = False
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        kept = _LOWER[self.source]
        kept[after] = 32
        self.data = kept[inside | after]
        self.at = np.concatenate([[0], np.cumsum(after.nonzero()[0] - self.start + 1)])

    def __len__(self) -> int:
        return len(self.start)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, and the different words (with their space) by number."""
        words = pa.LargeStringArray.from_buffers(len(self), pa.py_buffer(self.at), pa.py_buffer(self.data))
        coded = words.dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary
