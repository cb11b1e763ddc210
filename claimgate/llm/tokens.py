"""Text tokenization. Token ids are packed into binary values as little-endian unsigned 32-bit integers."""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from claimgate.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    map_text_batches,
)

ID = np.dtype("<u4")

DEFAULT_VOCABULARY = "word_bpe_49k.json"
END_ID = 1

CACHE_BYTES = 12 << 20
"""Each worker caches token ids for up to this many bytes of distinct words."""

_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 500
_PLAIN_WORD_PATTERN = "^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

_OTHER, _SPACE, _LETTER, _STOP = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
_BYTE_CLASSES[[code for code in range(128) if chr(code).isalpha()]] = _LETTER
_BYTE_CLASSES[list(b".,;:!?")] = _STOP

_PROBE_TEXT = "  It's a test,with 12 Words...\n\n\tÉté e\u0301 \u0301x \u00a0 naïve?! ΟΔΟΣ. 語 a.b  c ^ d\r\nend. "


class Vocabulary:
    """A `tokenizers` library definition file, broadcast to the executors. Special tokens are never added."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """`path` defaults to `DEFAULT_VOCABULARY` in the directory set by the `TOKENIZER_DIR` environment variable."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        self._shipped = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def ids(self, text: Column | str = "text", end_id: int | None = END_ID) -> Column:
        """Return the token ids of the full text, followed by `end_id`. Null text is treated as empty."""
        broadcast = self._shipped
        suffix = np.array([] if end_id is None else [end_id], ID).tobytes()

        def encode(texts: pa.Array) -> pa.Array:
            return pc.binary_join_element_wise(
                _get_encoder(broadcast).encode(texts), suffix, b""
            )

        return map_text_batches(encode, "binary", text, _SLICE_BYTES)

    def length(self, text: Column | str = "text") -> Column:
        """Return the number of tokens in the full text, excluding the end-of-document token."""
        broadcast = self._shipped

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pc.divide(
                pc.binary_length(_get_encoder(broadcast).encode(texts)).cast(
                    pa.int64()
                ),
                ID.itemsize,
            )

        return map_text_batches(count_tokens, "bigint", text, _SLICE_BYTES)


def _get_encoder(broadcast: Broadcast) -> "Encoder":
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    return broadcast.value.setdefault("encoder", Encoder(broadcast.value["definition"]))


class Encoder:
    """Caching wrapper that produces the same ids as the tokenizer but tokenizes each distinct word only once.

    This is valid for tokenizers that split on whitespace and punctuation and discard the whitespace. Other
    tokenizers are detected with a probe string and fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = self._ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> list[str]:
        """Translation table from the first 256 code points to their normalized, pre-tokenized forms."""
        normalize = self._tokenizer.normalizer.normalize_str
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return [
            "".join(part for part, _ in pre_tokenize(normalize(chr(code)))) or " "
            for code in range(256)
        ]

    @cached_property
    def splits_words(self) -> bool:
        if (
            None in (self._tokenizer.normalizer, self._tokenizer.pre_tokenizer)
            or self._spelling[ord(" ")] != " "
        ):
            return False
        return self._encode_by_word(pa.array([_PROBE_TEXT])).equals(
            self._encode_whole([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.splits_words:
            return self._encode_by_word(texts)
        return pa.concat_arrays(
            [self._encode_whole([text]) for text in texts.to_pylist()]
        )

    def _encode_whole(self, texts: Sequence[str]) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return binary_array(
            np.fromiter(chain.from_iterable(ids), ID),
            counts_to_offsets(list(map(len, ids))),
        )

    def _encode_plain(self, words: Sequence[str]) -> pa.Array:
        """Encode words of only Latin letters by calling the model directly, at half the cost of `_encode_whole`."""
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                " ".join(words).translate(self._spelling).split(),
            )
        )
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), ID)
        return binary_array(ids, counts_to_offsets(list(map(len, tokens))))

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        content, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _word_offsets(content, text_offsets)
        dict_encoded = binary_array(content, word_offsets).dictionary_encode()
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._ids_of_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return binary_array(
            id_bytes, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        # Look up cache entries in `words`, not the reverse, so that the hash table is built on the smaller side.
        cache_to_word_idx = (
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        )
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[cache_to_word_idx] = np.arange(len(cache_to_word_idx))
        cache_idx = cache_idx[:-1]
        miss_idx = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(
            words.take(miss_idx).cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        plain_idx = miss_idx[is_plain]
        other_idx = miss_idx[~is_plain]
        cache_idx[np.concatenate([plain_idx, other_idx])] = len(
            cache_to_word_idx
        ) + np.arange(len(miss_idx))

        def batch_words(indices: np.ndarray) -> Iterator[Sequence[str]]:
            return batched(
                words.take(indices).cast(pa.string()).to_numpy(False), _WORDS_PER_CALL
            )

        new_ids = [
            *map(self._encode_plain, batch_words(plain_idx)),
            *map(self._encode_whole, batch_words(other_idx)),
        ]
        all_words = pa.concat_arrays(
            [self._words, words.take(plain_idx), words.take(other_idx)]
        )
        all_ids = pa.concat_arrays([self._ids, *new_ids])
        # Frequent words tend to appear first, so keep the oldest entries when the cache is full.
        num_cached = (
            np.searchsorted(
                get_bytes_and_offsets(all_words)[1], CACHE_BYTES, side="right"
            )
            - 1
        )
        self._words, self._ids = all_words[:num_cached], all_ids[:num_cached]
        return all_ids.take(cache_idx)


def _word_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return word boundary offsets: between texts, before whitespace, and between a letter and trailing punctuation."""
    byte_classes = _BYTE_CLASSES[content]
    is_boundary = np.append(byte_classes == _SPACE, True)
    is_boundary[1:-1] |= (byte_classes[1:] == _STOP) & (byte_classes[:-1] == _LETTER)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
