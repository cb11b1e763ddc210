"""Test MinHash signatures against exact Jaccard similarity, and clusters against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimgate.llm import linking
from claimgate.llm.linking import Similarity, cluster_near_duplicates
from claimgate.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from claimgate.llm.shingles import HashSequences, WeightedSets, mix64
from claimgate.llm.signatures import LshBanding, dart_minhash, minhash
from claimgate.scratch import materialize
from tests.compare import assert_same_rows, group_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    components,
    replace_words,
    make_df,
    make_documents,
    make_text,
    shingles,
)


def weighted_jaccard(left: Counter, right: Counter) -> float:
    def sum_weights(counts: Counter) -> float:
        return sum(1 + math.log(count) for count in counts.values())

    return (
        sum_weights(left & right) / sum_weights(left | right)
        if left.keys() & right.keys()
        else 0.0
    )


def corpus() -> list[dict]:
    base = make_text("base", 200)
    chain = [make_text("chain", 200)]
    for step in range(8):
        chain.append(replace_words(chain[-1], step, 3))
    repeated_suffix = " la di da di dum" * 200
    texts = [
        *(replace_words(base, seed, seed % 8) for seed in range(40)),
        *reversed(chain),
        base.upper().replace("SS", "ß").replace(" ", "\n "),
        *(f"{make_text(seed, 40)} {make_text('passage', 90)}" for seed in range(15)),
        *(make_text(seed, 100) + repeated_suffix for seed in range(2)),
    ]
    return make_documents(texts) + corpora.make_edge_case_documents()


def duplicate_clusters(rows: list[dict]) -> list[list[dict]]:
    labels = components(
        [shingles(row["text"]) for row in rows],
        lambda a, b: weighted_jaccard(a, b) >= 0.8,
    )
    clusters = group_rows(range(len(rows)), lambda index: labels[index]).values()
    return [
        sorted(
            (rows[n] for n in cluster),
            key=lambda row: (row["doc_id"] is None, row["doc_id"]),
        )
        for cluster in clusters
    ]


def test_clusters_match_brute_force(spark, any_scale):
    expected = [
        {
            "doc_id": row["doc_id"],
            "class_id": cluster[0]["doc_id"],
            "class_size": len(cluster),
            "is_representative": not rank,
        }
        for cluster in duplicate_clusters(corpus())
        for rank, row in enumerate(cluster)
    ]
    assert max(row["class_size"] for row in expected) > 20
    assert_same_rows(
        find_duplicate_clusters(
            corpora.with_clashing_columns(make_df(spark, corpus()))
        ),
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        corpora.with_clashing_columns(make_df(spark, corpus()))
    )
    assert_same_rows(
        deduplicated_df,
        [
            corpora.with_clashing_fields(cluster[0])
            for cluster in duplicate_clusters(corpus())
        ],
    )


def test_empty_input_produces_no_clusters(spark):
    assert find_duplicate_clusters(make_df(spark, [])).count() == 0


def assert_single_bucket_matches_brute_force(
    spark, texts: list[str], weighted: bool = False
) -> list[list[int]]:
    texts_df = make_df(spark, make_documents(texts)).select(
        F.col("doc_id").alias("item"), "text"
    )
    items_df = texts_df.select(
        "item",
        F.md5("text").alias("digest"),
        F.lit(120).alias("size"),
        F.lit([7]).alias("bands"),
    )
    clusters_df = cluster_near_duplicates(
        materialize(items_df),
        lambda df, _: df.join(texts_df, "item"),
        Similarity(weighted=weighted),
    )

    shingle_sets = [
        shingles(text) if weighted else Counter(set(shingles(text))) for text in texts
    ]
    labels = components(shingle_sets, lambda a, b: weighted_jaccard(a, b) >= 0.8)
    expected = [
        cluster
        for cluster in group_rows(range(len(texts)), lambda item: labels[item]).values()
        if len(cluster) > 1
    ]
    actual = [
        sorted(row["item"] for row in cluster)
        for cluster in group_rows(collect_rows(clusters_df), "component").values()
    ]
    assert sorted(actual) == sorted(expected)
    return sorted(actual)


def test_finds_all_links_in_hot_bucket_when_leader_has_few_matches(spark, any_scale):
    texts = [
        replace_words(make_text("star", 120), seed, min(seed, 2)) for seed in range(16)
    ]
    for chain_id, length in enumerate([9, 1, 0, 1, 0, 1, 0, 2]):
        texts.append(make_text(chain_id, 120))
        for step in range(length):
            texts.append(replace_words(texts[-1], step, 2))
    assert_single_bucket_matches_brute_force(spark, texts)


def test_probes_cover_all_unconnected_pairs_in_each_bucket(spark):
    largest_component_sizes = {0: 1, 1: 4, 2: 5, 3: 20, 4: 29}
    load = linking.TILE_WORDS // 4
    labels = {
        100 * b + n: 100 * b + n * (n >= size)
        for b, size in largest_component_sizes.items()
        for n in range(30)
    }
    followers_df = spark.createDataFrame(
        [(item // 100, item, load) for item in labels], ["bucket", "item", "load"]
    )
    cells_df = linking._build_remaining_cells(
        linking._find_unresolved_followers(
            followers_df, spark.createDataFrame(list(labels.items()))
        )
    )

    pairs = (
        pair
        for cell in group_rows(collect_rows(cells_df), "cell").values()
        for pair in combinations(cell, 2)
    )
    compared_pairs = {
        tuple(sorted([a["item"], b["item"]]))
        for a, b in pairs
        if a["is_probe"] or b["is_probe"]
    }
    unconnected_pairs = {
        (a, b)
        for a, b in combinations(labels, 2)
        if a // 100 == b // 100 and labels[a] != labels[b]
    }
    assert unconnected_pairs <= compared_pairs


def fill_template(name: object, unique_words: int, template_words: int = 104) -> str:
    """Build a shared template (100 shingles by default) followed by words that each add a shingle unique to `name`."""
    return " ".join(
        [
            *(f"form{n}" for n in range(template_words)),
            *(f"{name}-{n}" for n in range(unique_words)),
        ]
    )


@pytest.mark.parametrize("weighted", [False, True])
def test_finds_sparse_links_among_templated_documents(spark, monkeypatch, weighted):
    monkeypatch.setattr(linking, "TILE_WORDS", 2_000)
    texts = [
        fill_template("first", 60),
        fill_template("terse", 10),
        fill_template("borderline", 15),
        fill_template("twins", 70),
        fill_template("twins", 75),
        fill_template("fragment", 0, 44),
        fill_template("fragment", 0, 54),
        *(
            f"{fill_template(name, 10, 0)}{' la di da' * 400} {fill_template('', 0, 70)}"
            for name in ("refrain", "chorus")
        ),
        *(fill_template(n, 16 + n) for n in range(30)),
    ]
    clusters = assert_single_bucket_matches_brute_force(spark, texts, weighted)
    assert clusters == [[1, 2], [3, 4], [5, 6], *[[7, 8]] * weighted]


@pytest.mark.parametrize(("own_words", "blank_forms"), [(60, 1), (15, 0), (15, 1)])
def test_avoids_all_pairs_comparison_of_templated_documents(
    spark, monkeypatch, own_words, blank_forms
):
    original_verify, row_counts = linking._verify, []

    def verify_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_verify(cells_df, *args)

    monkeypatch.setattr(linking, "_verify", verify_spy)
    monkeypatch.setattr(linking, "TILE_WORDS", 2_000)
    texts = [fill_template(n, own_words) for n in range(100)] + [
        fill_template("blank", 0)
    ] * blank_forms
    assert_single_bucket_matches_brute_force(spark, texts)
    assert sum(row_counts) < 3 * len(texts)


@pytest.mark.parametrize(("size", "shift"), [(1, 0), (3, 1), (40, 10), (5000, 500)])
def test_dart_minhash_estimates_weighted_jaccard_similarity(size, shift):
    rng = np.random.default_rng(size)
    weights = np.zeros((2, size + shift))
    weights[0, :size], weights[1, shift:] = 1 + rng.exponential(2, (2, size))
    elements = mix64(
        np.concatenate([np.arange(size), np.arange(size) + shift]).astype(np.uint64)
    )
    sets = WeightedSets(
        HashSequences(elements, np.array([0, size, 2 * size])), weights[weights > 0]
    )
    left, right = dart_minhash(sets, 4000)
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "short", make_text(1, 30), make_text(2, 3000)]

    def compute_signatures(batch: list[str]) -> list[list[int]]:
        return dart_minhash(
            Similarity(weighted=True).sets(HashSequences.of_words(pa.array(batch))), 120
        ).tolist()

    assert compute_signatures(texts) == [
        compute_signatures([text])[0] for text in texts
    ]


@pytest.mark.parametrize("weighted", [False, True])
def test_band_collision_rate_matches_theoretical_recall(weighted):
    banding, texts = LshBanding(bands=4, rows=5), []
    for pair_id in range(1500):
        tokens = [f"w{pair_id}-{position}" for position in range(54)]
        texts += [" ".join(tokens[:49]), " ".join(tokens[5:])]
    sets = Similarity().sets(HashSequences.of_words(pa.array(texts)))
    keys = banding.keys(
        dart_minhash(sets, 20) if weighted else minhash(sets.elements, 20)
    ).to_pylist()
    collision_rate = np.mean(
        [
            bool(set(left) & set(right))
            for left, right in zip(keys[::2], keys[1::2], strict=True)
        ]
    )
    assert collision_rate == pytest.approx(banding.recall(0.8), abs=0.04)


def test_tuning_maximizes_rows_per_band_for_target_recall():
    assert LshBanding.tuned(0.8, 0.9999, 128) == LshBanding(bands=24, rows=5)
    assert LshBanding(bands=21, rows=6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="can't reach"):
        LshBanding.tuned(0.1, 0.9999, 8)
