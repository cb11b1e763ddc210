"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, "Off-line dictionary-based compression").

The most frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass here replaces all
pairs near the highest frequency at once, so a shard takes about a dozen passes rather than one per rule.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from claimgate.llm.batches import counts_to_offsets

MIN_PAIR_COUNT = 4
"""Storing a rule and its length costs about four symbols, so replacing rarer pairs saves no space."""

_FREQUENCY_SPAN = 16
"""Factor by which the pair frequency threshold is lowered on each pass."""

_MIN_GAIN = 0.02
"""Once the threshold reaches `MIN_PAIR_COUNT`, stop when a pass shrinks the sequence by less than this fraction."""

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `len(terminals)` map to token ids; the rest expand to their rule's pair."""

    terminals: np.ndarray
    rules: np.ndarray
    """The left and right symbol of each rule, in two columns."""
    lengths: np.ndarray
    """The number of token ids that each symbol expands to."""
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> Self:
        is_used = np.zeros(int(token_ids.max(initial=0)) + 1, bool)
        is_used[token_ids] = True
        terminals = np.flatnonzero(is_used).astype(np.uint32)
        sequence = (np.cumsum(is_used, dtype=np.uint32) - np.uint32(1)).take(token_ids)
        rules = np.empty((0, 2), np.uint32)
        lengths = np.ones(len(terminals), np.uint32)
        min_count = len(token_ids)
        while len(sequence) > MIN_PAIR_COUNT:
            pairs = _encode_pairs(sequence, len(lengths))
            frequent_pairs, min_count = _find_frequent_pairs(pairs, min_count)
            previous_length = len(sequence)
            sequence, new_rules = _replace_pairs(
                sequence, _get_pair_priorities(pairs, frequent_pairs), len(lengths)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
            )
            if (
                min_count == MIN_PAIR_COUNT
                and previous_length - len(sequence) < _MIN_GAIN * previous_length
            ):
                break
        return cls(terminals, rules, lengths, sequence)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return counts_to_offsets(self.lengths.take(self.sequence))

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in [start, stop), using the stored lengths to expand only overlapping symbols."""
        start, stop, _ = slice(start, stop).indices(len(self))
        expanded = np.zeros(max(0, stop - start), np.uint32)
        first = np.searchsorted(self._offsets, start, side="right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        left, right = np.ascontiguousarray(self.rules.T)
        while len(symbols) and len(expanded):
            if len(expanded) < len(self):
                in_range = (positions < len(expanded)) & (
                    positions + self.lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal is only a placeholder, later overwritten by its first terminal within the range.
            expanded[np.maximum(positions, 0)] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.terminals))
            rule_ids = symbols.take(nonterminal_idx).astype(np.intp) - len(
                self.terminals
            )
            positions = positions.take(nonterminal_idx)
            left_symbols = left.take(rule_ids)
            symbols = np.concatenate([left_symbols, right.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + self.lengths.take(left_symbols)]
            )
        return self.terminals.take(expanded)


def _encode_pairs(sequence: np.ndarray, num_symbols: int) -> np.ndarray:
    """Encode each adjacent pair as one integer, using 32 bits when possible since those sort twice as fast."""
    dtype = np.uint32 if num_symbols <= 2**16 else np.uint64
    return sequence[:-1] * dtype(num_symbols) + sequence[1:]


def _find_frequent_pairs(
    pairs: np.ndarray, previous_min_count: int
) -> tuple[np.ndarray, int]:
    """Return the pairs to replace in this pass, in ascending order of frequency, and the count threshold used."""
    sorted_pairs = np.sort(pairs)
    starts = np.flatnonzero(np.append(True, sorted_pairs[1:] != sorted_pairs[:-1]))
    counts = np.diff(starts, append=len(sorted_pairs))
    min_count = max(
        MIN_PAIR_COUNT, min(previous_min_count, int(counts.max())) // _FREQUENCY_SPAN
    )
    frequent_idx = np.flatnonzero(counts >= min_count)
    return (
        sorted_pairs[
            starts[frequent_idx[np.argsort(counts[frequent_idx], kind="stable")]]
        ],
        min_count,
    )


def _get_pair_priorities(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in `frequent_pairs`, or 0 if it is absent.

    On a hash collision, the rarer pair is deferred to a later pass.
    """
    key_bits = 8 * pairs.itemsize
    hash_bits = min(key_bits, len(frequent_pairs).bit_length() + 4)
    multiplier = pairs.dtype.type(_HASH_MULTIPLIER >> (64 - key_bits) | 1)
    hash_table = np.zeros(2**hash_bits, np.min_scalar_type(len(frequent_pairs)))
    hash_table[(frequent_pairs * multiplier) >> (key_bits - hash_bits)] = np.arange(
        1, len(frequent_pairs) + 1
    )
    priorities = hash_table.take(
        ((pairs * multiplier) >> (key_bits - hash_bits)).astype(np.intp)
    )
    return priorities * (np.insert(frequent_pairs, 0, 0).take(priorities) == pairs)


def _replace_pairs(
    sequence: np.ndarray, priorities: np.ndarray, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the selected pairs with new symbols, and return the new sequence and rules.

    Where two pairs overlap, the more frequent one takes precedence.
    """
    is_selected = priorities > 0
    run_positions = (
        np.flatnonzero(is_selected[1:] & (priorities[1:] == priorities[:-1])) + 1
    )
    is_selected[1:] &= priorities[1:] >= priorities[:-1]
    is_selected[:-1] &= priorities[:-1] >= priorities[1:]
    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    run_start = np.maximum.accumulate(
        np.where(np.diff(run_positions, prepend=-1) > 1, run_positions, 0)
    )
    is_selected[run_positions[(run_positions - run_start) % 2 == 0]] = False

    positions = np.flatnonzero(is_selected)
    pair_ids = priorities.take(positions).astype(np.intp)
    sample_positions = np.full(int(pair_ids.max(initial=0)) + 1, -1)
    sample_positions[pair_ids] = positions
    # Recount, since overlaps with more frequent pairs may have eliminated most of a pair's occurrences.
    is_rule = np.bincount(pair_ids, minlength=1) >= MIN_PAIR_COUNT
    rules = np.column_stack(
        [sequence[sample_positions[is_rule]], sequence[sample_positions[is_rule] + 1]]
    )
    has_rule = is_rule.take(pair_ids)
    positions = positions[has_rule]
    pair_ids = pair_ids[has_rule]

    sequence[positions] = (
        (first_symbol - 1 + np.cumsum(is_rule)).astype(np.uint32).take(pair_ids)
    )
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.take(np.flatnonzero(keep_mask)), rules
