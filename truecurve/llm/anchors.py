"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004): the substring starting at the position
with the smallest hash. It depends only on the window's bytes. Consecutive windows usually share an
anchor and together form a segment. Every window of a text belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from truecurve.llm.arrays import Texts, is_group_start, uint64_windows

_WINDOWS_PER_BATCH = 1 << 17
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)


def _minimizer_positions(
    data: np.ndarray, anchor_length: int, num_candidates: int
) -> np.ndarray:
    """Return the leftmost minimum-hash position per sliding window of ``num_candidates`` hashes."""
    sort_keys = uint64_windows(data)[:-1] << 8 * max(0, 8 - anchor_length)
    sort_keys ^= sort_keys >> 29
    sort_keys *= _HASH_FACTOR
    sort_keys &= ~_POSITION_MASK
    sort_keys |= np.arange(len(data), dtype=np.uint64)
    covered = 1
    while covered < num_candidates:
        stride = min(covered, num_candidates - covered)
        sort_keys = np.minimum(sort_keys[:-stride], sort_keys[stride:])
        covered += stride
    return (sort_keys & _POSITION_MASK).view(np.int64)


def split_by_anchors(
    texts: Texts, window: int, anchor_length: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield batches of segments: ``owner``, ``start``, ``length``, ``anchor`` and digest halves.

    ``owner`` is the index of the source text. Only a ``periodic`` segment, which contains its
    anchor more than once, can contain duplicate windows.
    """
    num_candidates = window - anchor_length + 1
    for base in range(0, len(texts.data) - window + 1, _WINDOWS_PER_BATCH):
        data = texts.data[base : base + _WINDOWS_PER_BATCH + window - 1]
        num_windows, raw = len(data) - window + 1, data.tobytes()
        positions = _minimizer_positions(data, anchor_length, num_candidates)[
            :num_windows
        ]

        # Find runs of windows with the same minimizer; drop runs that cross a text boundary.
        boundaries = np.concatenate([texts.offsets, texts.offsets - window + 1]) - base
        is_run_start = is_group_start(positions)
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
        starts = np.flatnonzero(is_run_start)
        ends, text_idx = np.append(starts[1:], num_windows) + window - 1, texts.owners(
            starts + base
        )
        in_bounds = ends + base <= texts.offsets[text_idx + 1]
        if not in_bounds.any():
            continue
        starts, ends, text_idx = starts[in_bounds], ends[in_bounds], text_idx[in_bounds]
        hashes = [
            xxh3_64_intdigest(raw[i : i + anchor_length])
            for i in positions[starts].tolist()
        ]
        anchors = np.array(hashes, np.uint64).view(np.int64)

        # Merge consecutive runs with identical anchors, which occur in periodic text.
        run_start = np.maximum.accumulate(
            np.where(is_group_start(text_idx, anchors), starts, 0)
        )
        heads = np.flatnonzero(
            is_group_start(run_start, (starts - run_start) // num_candidates)
        )
        starts, ends, text_idx = (
            starts[heads],
            np.maximum.reduceat(ends, heads),
            text_idx[heads],
        )
        digests = [
            xxh3_128_digest(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        ]
        digest_halves = np.frombuffer(b"".join(digests), np.int64)
        yield {
            "owner": text_idx,
            "start": starts + base - texts.offsets[text_idx],
            "length": ends - starts,
            "anchor": anchors[heads],
            "digest_high": digest_halves[0::2],
            "digest_low": digest_halves[1::2],
            "periodic": np.diff(heads, append=len(anchors)) > 1,
        }
