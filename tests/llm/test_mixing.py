"""Test source targets against iterative redistribution, and sampling against expected inclusion probabilities."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from claimgate.llm.mixing import MixtureConfig, mix, plan_mix
from claimgate.llm.queries import MIXTURE
from tests.compare import assert_same_rows, group_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import make_document, make_df, words


def redistribute_targets(sizes: dict, weights: dict, volume: float) -> dict:
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, target in targets.items()
            if target > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def corpus() -> list[dict]:
    rng = random.Random(3)
    sources = ["Z", "a", "a", "a", "b10", "b9", "b9", "～", "😀", "", None]
    rows = [
        make_document(
            n, "w " * int(rng.lognormvariate(4, 1)), source=rng.choice(sources)
        )
        for n in range(600)
    ]
    return [
        *rows,
        *corpora.make_edge_case_documents(),
        make_document(2000, " ", source="blank"),
    ]


def test_source_totals_are_within_half_a_document_of_target(spark, any_scale):
    plan = collect_rows(
        plan_mix(corpora.with_clashing_columns(make_df(spark, corpus())), MIXTURE)
    )
    expected = Counter(
        (row["doc_id"], row["source"], len(words(row["text"]))) for row in corpus()
    )
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in plan) == expected
    )

    by_source = group_rows(plan, "source")
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
    )
    for source, rows in by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2
        )
        copies = {row["copies"] for row in rows}
        assert copies <= {0, 1} or copies <= {1, 2}


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = make_df(spark, corpus())
    mixed = collect_rows(
        mix(corpora.with_clashing_columns(docs_df).repartition(5), MIXTURE)
    )
    planned = [
        (row["doc_id"], row["size"])
        for row in collect_rows(plan_mix(docs_df, MIXTURE))
        for _ in range(row["copies"])
    ]
    assert Counter(
        (row["doc_id"], len(words(row["text"]))) for row in mixed
    ) == Counter(planned)
    assert all(row == corpora.with_clashing_fields(row) for row in mixed)


def test_sampling_is_proportional_to_importance(spark):
    docs_df = make_df(
        spark,
        [make_document(n, "w " * (1 + n % 3)) for n in range(9000)]
        + [make_document(-1, "w", source="other")],
    )
    mixture = MixtureConfig({"web": 1}, volume=7 / 12, importance=lambda size: size)
    sample_a, sample_b = (
        collect_rows(
            plan_mix(docs_df, replace(mixture, seed=seed)).filter("copies > 0")
        )
        for seed in (1, 2)
    )
    assert Counter(row["size"] for row in sample_a) == pytest.approx(
        {1: 750, 2: 1500, 3: 2250}, abs=80
    )
    assert {row["source"] for row in sample_a} == {"web"}
    assert {row["doc_id"] for row in sample_a} != {row["doc_id"] for row in sample_b}


@pytest.mark.parametrize("rows", [[], [make_document(1, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    expected_fields = {
        "size": 0,
        "source_size": 0,
        "target": 0.0,
        "taken": 0,
        "copies": 0,
        "source": "web",
    }
    assert_same_rows(
        plan_mix(make_df(spark, rows), MIXTURE),
        [{"doc_id": 1} | expected_fields for _ in rows],
    )
