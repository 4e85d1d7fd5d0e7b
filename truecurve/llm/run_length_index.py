"""Run-length Burrows-Wheeler transform (BWT) index sampled at run boundaries (Gagie et al., 2020).

The index size is proportional to the number of runs, which stays small however often a passage is
duplicated. A task builds one index for each of its shards, which are about 1 MB each.
"""

import numpy as np

from truecurve.llm.arrays import (
    Texts,
    is_group_start,
    uint64_windows,
    lengths_to_offsets,
)

# Three values below this limit can be packed into one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of positive symbols by prefix doubling with packed sort keys."""
    size = len(symbols)
    if max(size, symbols.max()) >= MAX_SYMBOLS:
        raise ValueError(f"an index holds fewer than {MAX_SYMBOLS} symbols")
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[: max(0, size - offset)] |= ranks[offset:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        sorted_ranks = np.cumsum(is_group_start(keys >> position_bits), dtype=np.uint64)
        if sorted_ranks[-1] == size:
            return order
        ranks[order], prefix_length = sorted_ranks, ranks_per_key * prefix_length


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
):
    """Return the longest common prefix (LCP) length per position pair, up to ``limits`` bytes."""
    windows = uint64_windows(data)
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.flatnonzero(limits), 0
    while len(active):
        diff_bits = windows[left[active] + offset] ^ windows[right[active] + offset]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        lengths[active] += matched_bytes
        offset += 8
        active = active[(matched_bytes == 8) & (limits[active] > offset)]
    return np.minimum(lengths, limits)


class RunLengthIndex:
    """Index over byte strings for finding matches of up to ``max_match_length`` bytes.

    Each string ends in a unique sentinel that sorts before all bytes, so matches never cross
    string boundaries and the end of string ``i`` is row ``i`` of the BWT.
    """

    def __init__(self, strings: Texts, max_match_length: int):
        self._offsets = strings.offsets
        self._horizon = max_match_length
        num_strings = len(strings)
        symbols = strings.data.astype(np.int32) + num_strings + 1
        symbols = np.insert(symbols, strings.offsets[1:], np.arange(1, num_strings + 1))
        bwt_positions = suffix_array(symbols) - 1
        bwt_positions[bwt_positions < 0] = len(symbols) - 1
        bwt = symbols[bwt_positions]

        self._first_rows = np.flatnonzero(is_group_start(bwt))
        self._last_rows = np.append(self._first_rows[1:], len(symbols)) - 1
        first_samples = bwt_positions[self._first_rows]
        last_samples = bwt_positions[self._last_rows]

        # The LF mapping (one backward step) orders the runs by symbol and keeps each contiguous.
        run_heads = np.maximum(bwt[self._first_rows] - num_strings, 0).astype(np.uint16)
        lf_order = np.argsort(run_heads, kind="stable")
        run_lengths = self._last_rows - self._first_rows + 1
        self._shifts = np.empty(len(lf_order), np.int64)
        self._shifts[lf_order] = (
            lengths_to_offsets(run_lengths[lf_order])[:-1] - self._first_rows[lf_order]
        )

        # In LF order, each run ends where the next starts. Their samples give the boundary LCP.
        ends = strings.offsets[1:] + np.arange(num_strings)
        limits = np.minimum(
            np.repeat(ends, strings.lengths + 1) - np.arange(len(symbols)),
            max_match_length,
        )
        upper = last_samples[lf_order[:-1]]
        lower = first_samples[lf_order[1:]]
        data = np.insert(strings.data, strings.offsets[1:], 0)
        boundary_lcp = _common_prefix_lengths(
            data, upper, lower, np.minimum(limits[upper], limits[lower])
        )
        self._match_above, self._match_below = np.zeros((2, len(lf_order)), np.int32)
        self._match_below[lf_order[:-1]] = self._match_above[lf_order[1:]] = (
            boundary_lcp
        )

    @property
    def runs(self) -> int:
        return len(self._first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All strings are traversed backwards in lockstep. The LCP with the row above or below grows
        by one inside a run and resets to the sampled value at a run boundary.
        """
        lengths = np.diff(self._offsets)
        rows = np.argsort(-lengths, kind="stable")
        ends = self._offsets[1:][rows]
        active_counts = np.searchsorted(-lengths[rows], -np.arange(lengths.max()))
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.empty(self._offsets[-1], np.int32)
        for step, num_active in enumerate(active_counts, 1):
            rows = rows[:num_active]
            run = np.searchsorted(self._last_rows, rows)
            is_first = rows == self._first_rows[run]
            is_last = rows == self._last_rows[run]
            lcp_above = np.where(
                is_first, self._match_above[run], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                is_last, self._match_below[run], lcp_below[:num_active] + 1
            )
            match_lengths[ends[:num_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._shifts[run]
        return np.minimum(match_lengths, self._horizon)
