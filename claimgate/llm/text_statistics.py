"""Language-agnostic document statistics that distinguish prose from low-quality text without a word list."""

import string

import numpy as np
import pyarrow as pa

from claimgate.llm.batches import get_bytes_and_offsets
from claimgate.llm.shingles import HashSequences

# ASCII character classes. All remaining bytes fall into a final "other" class.
_CHARACTER_CLASSES = {
    "space": " \t\v\f\r",
    "line_break": "\n",
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "punctuation": ".,;:'\"()-",
    "exclamation": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF_BYTE = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
for _number, _characters in enumerate(_CHARACTER_CLASSES.values()):
    _CLASS_OF_BYTE[list(_characters.encode())] = _number

STATISTIC_NAMES = (
    *(f"{name}_share" for name in [*_CHARACTER_CLASSES, "other"]),
    "repeated_word_share",
    "commonest_word_share",
    "repeated_triple_share",
    "commonest_triple_share",
    "log_words",
    "log_bytes_per_word",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text, in `STATISTIC_NAMES` order. Ratios are square-rooted to stabilize their variance."""
    content, offsets = get_bytes_and_offsets(texts)
    byte_lengths = np.diff(offsets)
    num_classes = len(_CHARACTER_CLASSES) + 1
    bin_idx = (
        np.repeat(np.arange(len(texts)) * num_classes, byte_lengths)
        + _CLASS_OF_BYTE[content]
    )
    byte_counts = np.bincount(bin_idx, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    words = HashSequences.of_words(texts)
    ratios = [
        byte_counts / np.maximum(byte_lengths, 1)[:, None],
        *_compute_repetition_ratios(words),
        *_compute_repetition_ratios(words.windows(3)),
    ]
    length_features = [
        np.log1p(words.counts),
        np.log((byte_lengths + 1) / np.maximum(words.counts, 1)),
    ]
    return np.column_stack([np.sqrt(np.column_stack(ratios)), *length_features])


def _compute_repetition_ratios(hashes: HashSequences) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of hashes that repeat any earlier hash and that repeat the most frequent one."""
    text_idx = hashes.owners
    num_texts = len(hashes.counts)
    # Pack the text index into the high bits so that one sort orders hashes within each text and preserves text order.
    index_bits = num_texts.bit_length()
    sorted_keys = np.sort(
        (text_idx.view(np.uint64) << (64 - index_bits)) | (hashes.values >> index_bits)
    )
    repeat_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    run_starts = np.flatnonzero(np.diff(repeat_idx, prepend=-2) > 1)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(
        max_repeats,
        text_idx[repeat_idx[run_starts]],
        np.diff(run_starts, append=len(repeat_idx)),
    )
    total = np.maximum(hashes.counts, 1)
    return (
        np.bincount(text_idx[repeat_idx], minlength=num_texts) / total,
        max_repeats / total,
    )
