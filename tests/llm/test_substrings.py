"""Test substring deduplication against a brute-force search over all paragraphs and sliding windows."""

import math

import pytest

from claimgate.llm.substrings import remove_duplicate_substrings
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    components,
    replace_words,
    make_df,
    make_documents,
    make_text,
    shingles,
    words,
)


def rank(row: dict) -> float:
    return math.inf if row["doc_id"] is None else row["doc_id"]


def surviving_words(rows: list[dict]) -> list[list[str]]:
    removed_positions = [set() for _ in rows]
    min_ranks = {}
    windows = []
    paragraphs = []
    for row_index, row in enumerate(rows):
        lower_words = [word.lower() for word in words(row["text"])]
        windows += [
            (row_index, start, 50, " ".join(lower_words[start : start + 50]))
            for start in range(len(lower_words) - 49)
        ]
        start = 0
        for line in (row["text"] or "").split("\n"):
            if len(words(line)) >= 50:
                paragraphs.append(
                    (row_index, start, len(words(line)), set(shingles(line)))
                )
            start += len(words(line))
    clusters = components(
        paragraphs, lambda a, b: 9 * len(a[3] & b[3]) >= 4 * (len(a[3]) + len(b[3]))
    )
    spans = windows + [
        (*paragraph[:3], cluster)
        for paragraph, cluster in zip(paragraphs, clusters, strict=True)
    ]
    for row_index, _, _, dedup_key in spans:
        min_ranks[dedup_key] = min(
            min_ranks.get(dedup_key, math.inf), rank(rows[row_index])
        )
    for row_index, start, size, dedup_key in spans:
        if min_ranks[dedup_key] < rank(rows[row_index]):
            removed_positions[row_index].update(range(start, start + size))
    return [
        [
            w
            for pos, w in enumerate(words(row["text"]))
            if pos not in removed_positions[n]
        ]
        for n, row in enumerate(rows)
    ]


def corpus() -> list[dict]:
    paragraph = make_text("paragraph", 140)
    passage = make_text("passage", 80).split(" ")
    texts = [
        *(
            f"{make_text(n, 8)}\n{replace_words(paragraph, n, n % 5)}\n{make_text(-n, 60)}"
            for n in range(1, 21)
        ),
        *(
            f"{make_text(('a', n), 70)} {' '.join(passage[n : 48 + 2 * n])} {make_text(('b', n), 70)}"
            for n in range(16)
        ),
        "\n".join(passage),
        *[make_text("whole copy", 300)] * 6,
        *[make_text("short copy", 49)] * 2,
        f"{make_text('own repeat', 60)}\n" * 3,
        *(f"{make_text(('c', n), 30)} {'again ' * 90}" for n in range(2)),
    ]
    return (
        make_documents(texts)
        + corpora.make_edge_case_documents()
        + [corpora.make_document(None, paragraph)]
    )


def test_removed_words_match_brute_force_search(spark, any_scale):
    rows = corpus()
    expected = [
        {
            "doc_id": row["doc_id"],
            "words": " ".join(remaining),
            "removed_words": len(words(row["text"])) - len(remaining),
        }
        for row, remaining in zip(rows, surviving_words(rows), strict=True)
    ]
    docs_df = corpora.with_clashing_columns(make_df(spark, rows))
    result = collect_rows(
        remove_duplicate_substrings(docs_df.withColumn("original", docs_df.text))
    )
    actual = [
        {
            "doc_id": row["doc_id"],
            "words": " ".join(words(row["text"])),
            "removed_words": row["removed_words"],
        }
        for row in result
    ]
    assert_same_rows(actual, expected)
    for row in result:
        assert row == corpora.with_clashing_fields(row)
        remaining_text = row["original"]
        for span in reversed(row["removed_spans"]):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["stop"] :]
            )
        assert remaining_text == row["text"]


def test_removal_leaves_one_separator_and_preserves_line_break(spark):
    cases = {
        "P": "P",
        "a P b": "a b",
        "a\nP b": "a\nb",
        "a P\nb": "a\nb",
        "a\nP\nb": "a\nb",
        "P\nb": "b",
        "a\nP": "a",
        " P\n": " ",
    }
    passage = f"{make_text(1, 30)}\n{make_text(2, 30)}"
    texts = [
        case.replace("a", f"A{n}").replace("b", f"B{n}").replace("P", passage)
        for n, case in enumerate(cases)
    ]
    result = dict(
        remove_duplicate_substrings(make_df(spark, make_documents(texts)))
        .select("doc_id", "text")
        .collect()
    )
    actual = [
        result[n].replace(passage, "P").replace(f"A{n}", "a").replace(f"B{n}", "b")
        for n in range(len(cases))
    ]
    assert actual == list(cases.values())


def test_empty_input_returns_expected_columns(spark):
    result_df = remove_duplicate_substrings(make_df(spark, []))
    assert (result_df.count(), result_df.columns) == (
        0,
        [*corpora.SCHEMA.names, "removed_words", "removed_spans"],
    )


def test_rejects_min_words_below_two(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_duplicate_substrings(make_df(spark, []), min_words=1)
