"""MinHash signatures of word shingles, with LSH bands and odd sketches (Mitzenmacher et al., 2014).

An odd sketch flips one bit per sample. Samples shared by two documents cancel in the XOR of their
sketches, so the Hamming distance estimates how many differ. At high similarity, a 64-byte sketch is
almost as accurate as the kilobyte of samples it summarizes.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from truecurve.llm.arrays import (
    Texts,
    is_group_start,
    uint64_windows,
    is_space,
    mix64,
    lengths_to_offsets,
)

SAMPLES = 288
SKETCH_BITS = 512

# Maximum probability that each stage (bands, sketches) misses a pair exactly at the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

SIGNATURE_FIELDS = "n_shingles long, set_key binary, bands array<long>, sketch binary"

_SEEDS = mix64(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS >> 32).astype(np.uint32) | 1
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 24


def _word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words, and each text's offset into them."""
    data = texts.data | (texts.data - np.uint8(ord("A")) < 26).view(
        np.uint8
    ) * np.uint8(32)
    starts, ends = texts.runs(~is_space(data))
    lengths = ends - starts
    windows = uint64_windows(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ chunk)
        pending = pending[remaining > 8]
    hashes[pending] = [xxh3_64_intdigest(data[starts[i] : ends[i]]) for i in pending]
    return mix64(hashes), np.searchsorted(starts, texts.offsets)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words, word_offsets = _word_hashes(texts)
    counts = np.diff(word_offsets)
    # Pad texts with too few words to one full shingle, using a sentinel hash.
    padding = np.where(counts > 0, np.maximum(0, width - counts), 0)
    words = np.insert(words, np.repeat(word_offsets[1:], padding), 0)
    word_offsets = lengths_to_offsets(counts + padding).tolist()
    shingles = words
    for shift in range(1, width):
        shingles = mix64(shingles[:-1]) + words[shift:]
    shingles = mix64(shingles)
    bounds = zip(word_offsets, word_offsets[1:])
    ordered = [
        np.sort(shingles[start : max(start, end - width + 1)]) for start, end in bounds
    ]
    offsets, ordered = lengths_to_offsets(
        [len(hashes) for hashes in ordered]
    ), np.concatenate(ordered)
    is_first = np.append(is_group_start(ordered), True)
    is_first[offsets] = True
    return ordered[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _minhash_samples(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a row of MinHash samples per set, salted by position. Empty sets get equal rows."""
    non_empty = np.flatnonzero(np.diff(offsets))
    keys = shingles.astype(np.uint32) | 1
    starts = offsets[non_empty]
    permuted = np.empty_like(keys)
    min_hashes = np.empty((SAMPLES, len(non_empty)), np.uint32)
    for factor, row in zip(_FACTORS, min_hashes):
        np.minimum.reduceat(np.multiply(keys, factor, out=permuted), starts, out=row)
    samples = np.zeros((len(offsets) - 1, SAMPLES), np.uint64)
    samples[non_empty] = min_hashes.T
    return mix64(samples ^ _SEEDS)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Convert each row of samples into a packed parity bitmap."""
    bits = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    flips = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(samples))
    return np.packbits((flips & 1).astype(np.uint8)).reshape(len(samples), -1)


def pairwise_hamming_distances(sketches: pa.Array, n_probes: int) -> np.ndarray:
    """Return the Hamming distances between the first ``n_probes`` sketches and all sketches."""
    words = Texts.of(sketches).data.view(np.uint64).reshape(len(sketches), -1).T.copy()
    return np.bitwise_count(words[:, :n_probes, None] ^ words[:, None, :]).sum(
        0, dtype=np.uint16
    )


def estimate_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the output of :func:`pairwise_hamming_distances`."""
    unsaturated = np.maximum(1 - 2 * np.asarray(distances, float) / SKETCH_BITS, 1e-9)
    return np.maximum(0, 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(unsaturated))


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 10 to 100"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The count and width of the widest LSH bands that meet :data:`MAX_FALSE_NEGATIVE_RATE`."""
        return next(
            (bands, width)
            for width in range(SAMPLES, 0, -1)
            for bands in range(1, SAMPLES // width + 1)
            if (1 - (self.percent / 100) ** width) ** bands <= MAX_FALSE_NEGATIVE_RATE
        )

    @cached_property
    def max_odd_bits(self) -> int:
        """The maximum Hamming distance between the sketches of a candidate pair.

        A pair at the threshold exceeds it with probability at most :data:`MAX_FALSE_NEGATIVE_RATE`.
        The number of differing samples is binomial, and each flips two random bits of the XOR.
        """
        p_diff = 1 - self.percent / 100
        p_odd = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
        flip_pmf = (p_odd == 0).astype(float)
        distance_pmf = np.zeros(SKETCH_BITS + 1)
        for count in range(SAMPLES + 1):
            p_count = (
                math.comb(SAMPLES, count)
                * p_diff**count
                * (1 - p_diff) ** (SAMPLES - count)
            )
            distance_pmf += p_count * flip_pmf
            for _ in range(2):
                flip_pmf = np.roll(flip_pmf * (1 - p_odd), 1) + np.roll(
                    flip_pmf * p_odd, -1
                )
        return int(
            np.searchsorted(np.cumsum(distance_pmf), 1 - MAX_FALSE_NEGATIVE_RATE)
        )

    def signatures(self, texts: Texts) -> list[pa.Array]:
        """Compute the :data:`SIGNATURE_FIELDS` columns. Equal shingle sets share a ``set_key``."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        set_keys = [
            xxh3_128_digest(hashes) for hashes in np.split(shingles, offsets[1:-1])
        ]
        samples = _minhash_samples(shingles, offsets)
        bands, width = self.banding
        buckets = (
            samples[:, : bands * width].reshape(-1, width).sum(axis=1).view(np.int64)
        )
        return [
            pa.array(np.diff(offsets)),
            pa.array(set_keys, pa.binary()),
            pa.ListArray.from_arrays(
                bands * np.arange(len(texts) + 1, dtype=np.int32), buckets
            ),
            pa.array(map(bytes, odd_sketches(samples)), pa.binary()),
        ]

    def may_link(self, sketches: pa.Array, n_probes: int) -> np.ndarray:
        """Return a mask of the pairs whose odd sketches are close enough to be candidates."""
        return pairwise_hamming_distances(sketches, n_probes) <= self.max_odd_bits

    def links(self, texts: pa.Array, n_probes: int) -> np.ndarray:
        """Return a mask of near-duplicate pairs by exact Jaccard similarity, without hashing."""
        shingle_ids: dict[tuple, int] = {}
        sets = []
        for text in texts.to_pylist():
            words = text.lower().split()
            shingles = set(zip(*(words[shift:] for shift in range(self.shingle_words))))
            shingles = shingles or {tuple(words)}
            sets.append(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )
        sizes = np.array([len(ids) for ids in sets])
        intersections = _intersection_sizes(np.concatenate(sets), sizes, n_probes)
        return 100 * intersections >= self.percent * (
            sizes[:n_probes, None] + sizes - intersections
        )


def _intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, n_probes: int, chunk_size: int = 4096
) -> np.ndarray:
    """Compute intersection sizes as an incidence matrix product, using only shared elements."""
    shared = np.bincount(elements) > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[shared[elements]]
    columns = lengths_to_offsets(shared)[elements[shared[elements]]]
    width = int(shared.sum())
    intersections = np.zeros((n_probes, len(sizes)), np.int64)
    for start in range(0, width, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sizes), min(chunk_size, width - start)), np.float32)
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence[:n_probes] @ incidence.T).astype(np.int64)
    return intersections
