"""MinHash signatures for sets and weighted sets, and the LSH bands used as their join keys.

Two signatures agree in each coordinate with a probability equal to the (weighted) Jaccard similarity of their sets.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from claimgate.llm.batches import enumerate_runs, matrix_to_list_array
from claimgate.llm.shingles import GOLDEN_RATIO_64, HashSequences, WeightedSets, mix64

_NO_DART = np.iinfo(np.uint64).max
_RANK_BITS = 44
"""Number of fractional bits in a dart's fixed-point rank. The bits are random, so they also identify the dart."""

_POISSON_STEPS = np.cumsum(
    [2**64 / math.e / math.factorial(k) for k in range(16)]
).astype(np.uint64)
"""CDF of a Poisson distribution with mean 1, scaled to the 64-bit hash range."""


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two texts are a candidate pair if all `rows` coordinates match in any of their `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_coordinates: int) -> Self:
        """Choose the most rows per band, and so the fewest false positives, that achieve `recall` at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_coordinates, 0, -1):
            for bands in range(1, max_coordinates // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_coordinates} coordinates can't reach a recall of {recall} at {threshold}"
        )

    @property
    def coordinates(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> pa.Array:
        """Return a list of band hashes for each signature."""
        band_hashes = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            band_hashes = mix64(band_hashes + signatures[:, row :: self.rows])
        return matrix_to_list_array(band_hashes.view(np.int64))


def minhash(shingles: HashSequences, num_coordinates: int) -> np.ndarray:
    """Return each text's minimum shingle hash under each permutation. Every text must have at least one shingle."""
    multipliers = (
        mix64(np.arange(1, num_coordinates + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
    )
    signatures = np.empty((len(shingles.counts), num_coordinates), np.uint64)
    permuted = np.empty_like(shingles.values)
    for coordinate, multiplier in enumerate(multipliers):
        np.multiply(shingles.values, multiplier, out=permuted)
        signatures[:, coordinate] = np.minimum.reduceat(permuted, shingles.offsets[:-1])
    return signatures


def dart_minhash(sets: WeightedSets, num_coordinates: int) -> np.ndarray:
    """Compute weighted signatures following Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).

    Each element's hash seeds a Poisson process that generates points ("darts") in a weight-rank plane. A dart hits
    a set if it lies below the element's weight in that set. Each dart maps to one coordinate, which keeps the hit
    with the lowest rank. The planes are divided into unit cells, which are evaluated only up to the rank at which
    all coordinates are filled, so a set costs O(elements + k log k) for k coordinates, not O(elements * k).
    """
    element_idx, strip_idx = enumerate_runs(np.ceil(sets.weights).astype(np.int64))
    set_idx = sets.elements.owners[element_idx]
    seeds = mix64(
        sets.elements.values[element_idx]
        + (strip_idx.view(np.uint64) + 1) * GOLDEN_RATIO_64
    )
    coverage = np.minimum(sets.weights[element_idx] - strip_idx, 1.0)

    signatures = np.full((len(sets.elements.counts), num_coordinates), _NO_DART)
    set_weights = np.bincount(set_idx, coverage, len(signatures))
    next_rank = np.zeros(len(signatures), np.int64)
    target_darts = num_coordinates * (math.log(num_coordinates) + 1)
    while len(set_idx):
        rank_increment = np.ceil(target_darts / set_weights).astype(np.int64)
        strip_idx, rank_offset = enumerate_runs(rank_increment[set_idx])
        _throw_darts(
            signatures,
            set_idx[strip_idx],
            seeds[strip_idx],
            coverage[strip_idx],
            next_rank[set_idx[strip_idx]] + rank_offset,
        )
        next_rank += rank_increment
        unfilled = (signatures == _NO_DART).any(axis=1)[set_idx]
        set_idx = set_idx[unfilled]
        seeds = seeds[unfilled]
        coverage = coverage[unfilled]
        target_darts = 2 * num_coordinates
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    set_idx: np.ndarray,
    seeds: np.ndarray,
    coverage: np.ndarray,
    base_ranks: np.ndarray,
) -> None:
    """Generate the darts in each unit cell and update `signatures` in place.

    A cell is described by its set index, strip seed, fraction below the element's weight, and lowest rank.
    """
    base_ranks = base_ranks.view(np.uint64)
    cell_hashes = mix64(seeds + base_ranks * GOLDEN_RATIO_64)
    active_cells = np.arange(len(cell_hashes))
    for dart_number, cdf_threshold in enumerate(_POISSON_STEPS, start=1):
        active_cells = active_cells[cell_hashes[active_cells] > cdf_threshold]
        if not len(active_cells):
            return
        darts = mix64(cell_hashes[active_cells] + np.uint64(dart_number))
        hits = np.flatnonzero(
            ((darts * GOLDEN_RATIO_64) >> 11).view(np.int64)
            < coverage[active_cells] * 2.0**53
        )
        darts, hit_cells = darts[hits], active_cells[hits]
        coordinate = (
            ((darts >> _RANK_BITS) * np.uint64(signatures.shape[1]))
            >> (64 - _RANK_BITS)
        ).view(np.int64)
        rank = (base_ranks[hit_cells] << _RANK_BITS) | (
            darts & np.uint64(2**_RANK_BITS - 1)
        )
        np.minimum.at(
            signatures.ravel(),
            set_idx[hit_cells] * signatures.shape[1] + coordinate,
            rank,
        )
