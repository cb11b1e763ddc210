"""Test the subset-sum search against brute force, and packed sequences against their source documents."""

import math
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimgate.llm import packing
from claimgate.llm.packing import (
    assemble_sequences,
    find_best_fit_subset,
    pack_min_bin_slack,
    pack_documents,
)
from claimgate.llm.queries import packed_chunks
from claimgate.llm.tokens import ID
from claimgate.scratch import materialize
from tests.compare import group_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import make_df, make_documents, make_text


def gapless_sequences(chunks: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = group_rows(
        sorted(chunks, key=lambda chunk: chunk["offset"]), "sequence_id"
    )
    for sequence in sequences.values():
        *offsets, length = accumulate(
            (chunk["length"] for chunk in sequence), initial=0
        )
        assert [chunk["offset"] for chunk in sequence] == offsets
        assert length <= capacity
    return sequences


@given(lengths=st.lists(st.integers(1, 30), max_size=9), room=st.integers(0, 60))
def test_best_fit_subset_is_optimal(lengths, room):
    length_counts = [lengths.count(length) for length in range(31)]
    selected = find_best_fit_subset(
        length_counts, sum(1 << length for length in set(lengths)), room
    )
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in subset_sums if total <= room)


def test_finds_perfect_packing_missed_by_best_fit_decreasing():
    lengths = np.array([51, 27, 26] * 6 + [23] * 12)
    bins, _ = pack_min_bin_slack(lengths, 100)
    assert np.bincount(bins, lengths).tolist() == [100] * 9


@pytest.mark.parametrize("capacity", [1, 256])
def test_packs_each_token_once_and_splits_only_long_documents(
    spark, vocabulary, encode, monkeypatch, capacity
):
    monkeypatch.setattr(packing, "POOL_TOKENS", 20_000)
    rows = make_documents(
        [make_text(n, n) for n in range(80)] + ["a " * 255, "a " * 256, "a " * 511]
    )
    rows += [
        row
        for row in corpora.make_edge_case_documents()
        if capacity > 1 or len(row["text"] or "") < 1000
    ]
    packed_df = materialize(
        pack_documents(
            corpora.with_clashing_columns(make_df(spark, rows)), vocabulary, capacity
        )
    )
    chunks = collect_rows(packed_df)

    expected = Counter()
    for row in rows:
        token_ids = np.array(encode(row["text"]), ID)
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk_tokens = token_ids[start : start + capacity]
            expected[
                row["doc_id"],
                chunk_index,
                start,
                len(chunk_tokens),
                chunk_tokens.tobytes(),
            ] += 1
    assert (
        Counter(
            tuple(row[n] for n in ("doc_id", "piece", "start", "length", "ids"))
            for row in chunks
        )
        == expected
    )
    expected_ids = {
        key: b"".join(chunk["ids"] for chunk in sequence)
        for key, sequence in gapless_sequences(chunks, capacity).items()
    }
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    } == expected_ids


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, sample):
    chunks = collect_rows(packed_chunks(spark, sample))
    assert len(gapless_sequences(chunks, 4096)) == math.ceil(
        sum(chunk["length"] for chunk in chunks) / 4096
    )


def test_empty_input_produces_no_chunks(spark, vocabulary):
    assert pack_documents(make_df(spark, []), vocabulary).count() == 0
