"""Small numpy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


@dataclass
class Texts:
    """Byte strings laid end to end: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | list) -> "Texts":
        """View strings or byte strings, none of them null."""
        if isinstance(strings, list):
            strings = pa.array(strings, pa.large_binary())
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The string that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of ascending spans that do not overlap."""
        edges = np.append(np.column_stack([starts, ends]).ravel(), len(self.data))
        return Texts(self.data, edges).to_arrow().take(np.arange(0, 2 * len(starts), 2))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of flagged bytes that stay within one string."""
        joined = np.zeros(len(inside) + 1, bool)
        np.logical_and(inside[1:], inside[:-1], out=joined[1:-1])
        joined[self.offsets] = False
        return (
            np.flatnonzero(inside & ~joined[:-1]),
            np.flatnonzero(inside & ~joined[1:]) + 1,
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or one of tab to carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """For every position and the end, the next eight bytes as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Which rows are the first or differ from the row before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def slices_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive slices of at most ``size``; a larger item is a slice by itself."""
    first = 0
    while first < len(offsets) - 1:
        fitting = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = max(first + 1, fitting)
        yield first, end
        first = end


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by numeric ``keys`` so that no group is split between two.

    Yields each batch with the row offsets of its groups. The groups must be of bounded size.
    """
    held = None
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        starts = np.flatnonzero(is_group_start(*(rows[key].to_numpy() for key in keys)))
        held = rows.slice(starts[-1])
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    if held is not None:
        yield held, np.array([0, len(held)])
