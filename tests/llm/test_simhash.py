"""Test SimHash fingerprints against a Python reference, and block-table search against an all-pairs comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimgate.llm import simhash
from tests.compare import collect_rows
from tests.llm import corpora
from tests.llm.corpora import replace_words, make_df, make_documents, make_text, words

FINGERPRINT_SCHEMA = "high bigint, low bigint"


def fingerprint_to_int(fingerprint) -> int:
    return (fingerprint["high"] % 2**64) << 64 | fingerprint["low"] % 2**64


def halves_of(number: int) -> tuple[int, int]:
    raw = number.to_bytes(16)
    return int.from_bytes(raw[:8], signed=True), int.from_bytes(raw[8:], signed=True)


def test_fingerprint_bits_match_weighted_majority_of_term_hashes(spark):
    rows = (
        make_documents([make_text(1, 200), "tie tye", "Same SAME same"])
        + corpora.make_edge_case_documents()
    )
    terms_df = spark.createDataFrame(
        [(word.lower(),) for row in rows for word in set(words(row["text"]))],
        "term string",
    )
    hashed_df = terms_df.select(
        "term",
        *(
            F.xxhash64(F.lit(n), "term").alias(half)
            for n, half in enumerate(simhash.HALF_COLUMNS)
        ),
    )
    term_hashes = {
        row["term"]: fingerprint_to_int(row) for row in collect_rows(hashed_df)
    }

    def compute_reference_simhash(text: str | None) -> str:
        features = [
            (term_hashes[term], min(len(term), 12))
            for term in {word.lower() for word in words(text)}
        ]
        bit_scores = (
            sum(
                weight if term_hash >> bit & 1 else -weight
                for term_hash, weight in features
            )
            for bit in range(128)
        )
        return (
            f"{sum(1 << bit for bit, score in enumerate(bit_scores) if score > 0):032x}"
        )

    fingerprints_df = simhash.compute_fingerprints(
        corpora.with_clashing_columns(make_df(spark, rows))
    )
    actual = fingerprints_df.select(
        "doc_id", simhash.as_hex(F.struct(*simhash.HALF_COLUMNS))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        {(row["doc_id"], compute_reference_simhash(row["text"])) for row in rows}
    )


def test_similarity_decreases_as_more_words_are_replaced(spark):
    base_text = make_text("base", 600)
    fingerprints_df = simhash.compute_fingerprints(
        make_df(
            spark,
            make_documents([replace_words(base_text, n, n) for n in (0, 10, 150, 600)]),
        )
    )
    fingerprint = F.struct(*simhash.HALF_COLUMNS)
    base_fingerprint = F.struct(
        *(
            F.lit(fingerprints_df.filter("doc_id = 0").first()[half]).alias(half)
            for half in simhash.HALF_COLUMNS
        )
    )
    similarities = [
        row[0]
        for row in fingerprints_df.orderBy("doc_id")
        .select(simhash.estimate_cosine_similarity(fingerprint, base_fingerprint))
        .collect()
    ]
    assert similarities == pytest.approx([1, 0.98, 0.72, 0.1], abs=0.15)
    assert similarities[0] == 1 > similarities[1]


@pytest.mark.parametrize("radius", [1, 6])
def test_block_tables_find_each_pair_within_hamming_radius_exactly_once(
    spark, any_scale, radius
):
    rng = random.Random(radius)
    centres = [0, 2**128 - 1, *(rng.getrandbits(128) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 7)))
        for _ in range(300)
    )
    hashes = [
        rng.choice([centres[2], rng.choice(centres)]) ^ mask for mask in flip_masks
    ]
    fingerprints_df = spark.createDataFrame(
        [*map(halves_of, hashes), (None, None)], FINGERPRINT_SCHEMA
    )

    neighbour_rows = collect_rows(
        simhash.find_neighbours_within_radius(fingerprints_df, radius)
    )
    actual = sorted(
        (fingerprint_to_int(row), fingerprint_to_int(neighbour))
        for row in neighbour_rows
        for neighbour in row["near"]
    )
    assert actual == sorted(
        (a, b)
        for a in set(hashes)
        for b in set(hashes)
        if 0 < (a ^ b).bit_count() <= radius
    )


def test_empty_input_has_no_neighbours(spark):
    assert (
        simhash.find_neighbours_within_radius(
            simhash.compute_fingerprints(make_df(spark, []))
        ).count()
        == 0
    )
