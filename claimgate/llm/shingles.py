"""Vectorised 64-bit hashing of words and word n-grams (shingles) over a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimgate.llm.batches import enumerate_runs, counts_to_offsets

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class HashSequences:
    """One sequence of hashes per text, stored as a flat array with offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_words(cls, texts: pa.Array) -> Self:
        """Compute one case-insensitive hash per word. Each distinct word is hashed only once."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        distinct_words = (
            pc.utf8_lower(encoded.dictionary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty string when splitting.
        empty_positions = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets = counts_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            hashes[np.delete(codes, empty_positions)],
            offsets - np.searchsorted(empty_positions, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def select(self, mask: np.ndarray) -> Self:
        """Return the sequences selected by a boolean mask over the texts."""
        return type(self)(
            self.values[np.repeat(mask, self.counts)],
            counts_to_offsets(self.counts[mask]),
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each text's whole sequence."""
        return pa.array(map(xxhash.xxh3_128_digest, self.split()), pa.binary())

    def windows(self, width: int) -> Self:
        """Return one hash per sliding window of `width` hashes. Texts shorter than `width` produce none."""
        return self._runs(np.maximum(self.counts - width + 1, 0), width)

    def shingles(self, width: int) -> Self:
        """Like `windows`, but a text shorter than `width`, even an empty one, produces one hash of its whole sequence."""
        return self._runs(np.maximum(self.counts - width + 1, 1), width)

    def _runs(self, counts: np.ndarray, width: int) -> Self:
        # A window's polynomial rolling hash is a difference of two prefix sums, so the cost is independent of width.
        text_indices, positions = enumerate_runs(counts)
        starts = self.offsets[text_indices] + positions
        stops = np.minimum(starts + width, self.offsets[1:][text_indices])
        prefix_sums = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(
            self.values * np.cumprod(np.full(len(self.values), GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(len(prefix_sums), _GOLDEN_RATIO_64_INVERSE))
        return type(self)(
            mix64((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]),
            counts_to_offsets(counts),
        )


@dataclass(frozen=True)
class WeightedSets:
    """The distinct shingles of each text, each with a weight of at least 1."""

    elements: HashSequences
    weights: np.ndarray

    @classmethod
    def of(cls, shingles: HashSequences, weighted: bool) -> Self:
        """Deduplicate each text's shingles. If `weighted`, use 1 + ln(count) so that a repeated line can't dominate."""
        distinct, counts = zip(
            *(np.unique(hashes, return_counts=True) for hashes in shingles.split()),
            strict=True
        )
        elements = HashSequences(
            np.concatenate(distinct),
            counts_to_offsets([len(hashes) for hashes in distinct]),
        )
        return cls(
            elements,
            (
                1 + np.log(np.concatenate(counts))
                if weighted
                else np.ones(len(elements.values))
            ),
        )

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        bounds = pairwise(self.elements.offsets.tolist())
        return [
            (self.elements.values[start:stop], self.weights[start:stop])
            for start, stop in bounds
        ]
