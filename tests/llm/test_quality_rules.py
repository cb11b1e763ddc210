"""Test text statistics against a Python reference, quantile sketch accuracy, and per-group outlier thresholds."""

import re
from collections import Counter

import numpy as np
import pytest

from claimgate.llm import quantile_sketches
from claimgate.llm.quality_rules import assess_quality, filter_by_quality
from claimgate.llm.queries import quality_verdicts
from tests.compare import assert_same_rows, collect_rows, table_rows
from tests.llm import corpora
from tests.llm.corpora import make_document, make_df, make_documents, make_text, words


def expected_counts(row: dict) -> dict:
    text = row["text"] or ""
    tokens = words(row["text"])
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if words(line)]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    }


def test_counts_match_reference_for_edge_cases(spark):
    distinct = " ".join(f"w{n}" for n in range(30))
    edge_cases = [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \nx\n \nx\r\nX",
        f"{distinct}{' a' * 30}",
        distinct + " a" * 31,
    ]
    rows = make_documents(edge_cases) + corpora.make_edge_case_documents()
    quality_df = assess_quality(corpora.with_clashing_columns(make_df(spark, rows)))
    assert_same_rows(
        quality_df.drop("kept", "outlying"), [expected_counts(row) for row in rows]
    )
    assert quality_df.filter("kept IS NULL OR (kept AND base_failed)").count() == 0


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, sample):
    quality_df = quality_verdicts(spark, sample)
    assert_same_rows(
        quality_df.drop("kept", "outlying"),
        [expected_counts(row) for row in table_rows(sample, "documents")],
    )
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(quality_df)
        if not row["base_failed"]
    }
    labels = [
        row for row in table_rows(sample, "labels") if row["doc_id"] in kept_by_id
    ]
    false_positive_rate, recall = (
        np.mean(
            [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == quality]
        )
        for quality in (0, 1)
    )
    assert (false_positive_rate <= 0.05, recall >= 0.97) == (True, True)


def test_outlier_thresholds_fall_back_from_source_to_language_to_corpus(
    spark, any_scale
):
    def make_group(
        first_id: int, count: int, lang: str | None, source: str | None, separator: str
    ) -> list[dict]:
        ids = range(first_id, first_id + count)
        return [
            make_document(n, make_text(n, 150).replace(" ", separator), lang, source)
            for n in ids
        ]

    inliers = [
        *make_group(0, 120, "en", "news", " "),
        *make_group(200, 12, "en", "code", "# "),
        *make_group(300, 12, None, None, "# "),
        *make_group(400, 1, None, "rare source", "# "),
    ]
    outliers = [
        *make_group(500, 1, "en", "news", "# ") * 2,
        *make_group(501, 1, "en", "rare source", "# "),
        *make_group(502, 1, "rare language", "code", "# "),
    ]
    filtered_df = filter_by_quality(
        corpora.with_clashing_columns(make_df(spark, inliers + outliers)), min_peers=10
    )
    assert_same_rows(
        filtered_df, [corpora.with_clashing_fields(row) for row in inliers]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_keeps_no_documents(spark, texts):
    assert [
        row.kept
        for row in assess_quality(make_df(spark, make_documents(texts))).collect()
    ] == [False] * len(texts)


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 4, 1700)]
    )
    df = spark.createDataFrame(
        [(n % 7, v) for n, v in enumerate([*values.tolist(), None])],
        "part int, value double",
    )
    merged_df = quantile_sketches.merge(
        quantile_sketches.build_sketch(df, ["part"], "value"), []
    )
    probabilities = {"tenth": 0.1, "half": 0.5, "all": 1.0}
    count, *estimates = quantile_sketches.estimate_quantiles(
        merged_df, [], **probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert (count, estimates) == (
        2000,
        pytest.approx(exact.tolist(), rel=quantile_sketches.RELATIVE_ERROR),
    )
