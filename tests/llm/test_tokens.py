"""Test token encoding, counting and storage using the reference tokenizer and exact round trips."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from claimgate.llm import token_files, tokens
from claimgate.llm.grammar import Grammar
from claimgate.llm.queries import stored_tokens
from claimgate.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncation_stats,
)
from claimgate.llm.tokens import DEFAULT_VOCABULARY, ID, Encoder
from tests.compare import assert_same_rows, collect_rows, table_rows
from tests.llm import corpora
from tests.llm.corpora import make_df, make_documents, make_text

EDGE_CASE_TEXT = st.text(
    st.sampled_from("aAbsté \n\t.,!?'^1-Σİ\u0301  \x1c\x85😀語"), max_size=30
)


def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def decode_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID).tolist()


def corpus() -> list[dict]:
    return (
        make_documents([make_text(i % 50, i % 50 * 7) for i in range(120)])[::-1]
        + corpora.make_edge_case_documents()
    )


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(definition(DEFAULT_VOCABULARY))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(), min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert encoder.splits_words
    assert [
        decode_token_ids(ids) for ids in encoder.encode(pa.array(texts)).to_pylist()
    ] == [encode(t)[:-1] for t in texts]


def test_full_cache_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 100)
    encoder = Encoder(definition(DEFAULT_VOCABULARY))
    for text in (make_text(seed, 200) for seed in range(3)):
        assert (
            decode_token_ids(encoder.encode(pa.array([text]))[0].as_py())
            == encode(text)[:-1]
        )


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    byte_level_json = definition("byte_bpe_50k.json")
    text = "Two  spaces,\n\n\tand a tab. "
    expected = (
        Tokenizer.from_str(byte_level_json).encode(text, add_special_tokens=False).ids
    )
    assert (
        decode_token_ids(Encoder(byte_level_json).encode(pa.array([text]))[0].as_py())
        == expected
    )


def test_length_profile_statistics_match_numpy(spark, vocabulary, encode, any_scale):
    lengths = np.array([len(encode(row["text"])) - 1 for row in corpus()])
    docs_df = corpora.with_clashing_columns(make_df(spark, corpus()))
    histograms = [
        length_histogram(docs_df.filter(f"{negation} (doc_id % 2 <=> 0)"), vocabulary)
        for negation in ("", "NOT")
    ]
    profile_df = length_profile(histograms[0].union(histograms[1]))

    def compute_truncation(limit: int) -> dict:
        return {
            "longer_documents": (lengths > limit).sum(),
            "truncated_tokens": np.minimum(lengths, limit).sum(),
        }

    def build_profile_row(length: int) -> dict:
        length_stats = {
            "length": length,
            "documents": (lengths == length).sum(),
            "quantile": (lengths <= length).mean(),
        }
        totals = {"total_documents": len(lengths), "total_tokens": lengths.sum()}
        return (
            length_stats
            | totals
            | compute_truncation(length)
            | {"longer_tokens": lengths[lengths > length].sum()}
        )

    limits = [0, 1, 100, 4096, 10**9]
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert_same_rows(profile_df, [build_profile_row(length) for length in set(lengths)])
    assert_same_rows(
        truncation_stats(profile_df, limits),
        [{"limit": limit} | compute_truncation(limit) for limit in limits],
    )
    expected = dict(
        zip(
            quantiles,
            np.quantile(lengths, quantiles, method="inverted_cdf"),
            strict=True,
        )
    )
    assert dict(length_quantiles(profile_df, quantiles).collect()) == expected


def test_empty_corpus_has_empty_profile(spark, vocabulary):
    profile_df = length_profile(length_histogram(make_df(spark, []), vocabulary))
    assert (
        profile_df.count()
        == truncation_stats(profile_df, [8]).count()
        == length_quantiles(profile_df, [0.5]).count()
        == 0
    )


@settings(deadline=None, max_examples=300)
@given(
    runs=st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=5), st.integers(1, 40)
        ),
        max_size=8,
    ),
    start=st.integers(0, 300),
    size=st.integers(0, 300),
)
def test_grammar_compression_round_trips_any_range(runs, start, size):
    ids = [token for phrase, repeats in runs for token in phrase * repeats]
    grammar = Grammar.compress(np.array(ids, ID))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, start + size).tolist() == ids[start : start + size]


def test_grammar_compresses_repeats_with_ids_wider_than_16_bits():
    phrase = np.random.default_rng(0).permutation(70_000).astype(ID)
    grammar = Grammar.compress(np.tile(phrase, 8))
    assert len(grammar.sequence) < 1000
    assert np.array_equal(grammar.expand(), np.tile(phrase, 8))


def test_token_store_round_trips_documents_and_ranges(
    spark, vocabulary, encode, folder
):
    docs_df = corpora.with_clashing_columns(make_df(spark, corpus()))
    token_files.write_tokens(docs_df, vocabulary, folder.path, shard_tokens=3000)
    encoded_docs = [
        (row["doc_id"], np.array(encode(row["text"]), ID).tobytes()) for row in corpus()
    ]
    encoded_docs.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    offsets = accumulate((len(ids) // 4 for _, ids in encoded_docs), initial=0)
    expected = [
        {"doc_id": n, "start": next(offsets), "n_tokens": len(ids) // 4, "ids": ids}
        for n, ids in encoded_docs
    ]
    assert_same_rows(token_files.read_documents(spark, folder.path), expected)

    shards_table = pa.concat_tables(
        map(pq.read_table, sorted(Path(folder.path).glob("shards/part-*")))
    )
    assert shards_table["doc_ids"].combine_chunks().flatten().to_pylist() == [
        doc_id for doc_id, _ in encoded_docs
    ]
    token_stream = decode_token_ids(b"".join(ids for _, ids in encoded_docs))
    for start, stop in [
        (0, 1),
        (2_500, 20_000),
        (len(token_stream) - 3, len(token_stream) + 9),
        (7, 7),
    ]:
        parts = sorted(
            token_files.read_range(spark, folder.path, start, stop).collect()
        )
        assert (
            decode_token_ids(b"".join(part.ids for part in parts))
            == token_stream[start:stop]
        )


def test_empty_token_store_is_readable_and_cannot_be_overwritten(
    spark, vocabulary, folder
):
    token_files.write_tokens(make_df(spark, []), vocabulary, folder.path)
    assert token_files.read_documents(spark, folder.path).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_tokens(make_df(spark, []), vocabulary, folder.path)


def test_token_store_round_trips_sample_corpus(spark, sample, encode):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample, "documents")}
    start = 0
    for row in sorted(
        collect_rows(stored_tokens(spark, sample)), key=lambda row: row["doc_id"]
    ):
        ids = np.array(encode(texts.pop(row["doc_id"])), ID)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            zlib.crc32(ids),
        )
        start += len(ids)
    assert not texts
