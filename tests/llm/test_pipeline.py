"""End-to-end tests that each corpus pipeline stage's results propagate to the next stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimgate.scratch import materialize
from tests.compare import collect_rows
from tests.llm import corpora
from tests.llm.corpora import make_document, replace_words, make_df, make_text, words

JUNK_IDS = range(100, 140)
COPY, NEAR_COPY, QUOTING = 200, 201, 202


def write_corpus(folder, rows: list[dict]) -> str:
    labels = [
        {"doc_id": n, "quality": int(n not in JUNK_IDS)}
        for n in [*range(JUNK_IDS.stop), *range(1000, 1010)]
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, corpora.SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    rows = [
        *(
            make_document(n, make_text(n, 150), source=f"source {n % 3}")
            for n in range(JUNK_IDS.start)
        ),
        *(make_document(n, make_text(n, 150).replace(" ", "$$$ ")) for n in JUNK_IDS),
        make_document(COPY, make_text(1, 150)),
        make_document(
            NEAR_COPY, replace_words(make_text(2, 150), 0, 1).replace("0", "o")
        ),
        make_document(
            QUOTING,
            f"{make_text('before', 50)} {make_text(3, 60)} {make_text('after', 40)}",
        ),
        *corpora.make_edge_case_documents(),
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), rows)
    docs_df = corpora.with_clashing_columns(make_df(spark, rows))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = collect_rows(docs_df)
    return stage_outputs


def ids(rows: list[dict]) -> set[int]:
    return {row["doc_id"] for row in rows} & set(range(1000))


def test_drops_low_quality_then_duplicates_and_keeps_clean_documents(outputs):
    assert ids(outputs["quality_classifier"]) == {
        *range(JUNK_IDS.start),
        COPY,
        NEAR_COPY,
        QUOTING,
    }
    assert (
        ids(outputs["near_dedup"])
        == ids(outputs["substring_dedup"])
        == {*range(JUNK_IDS.start), QUOTING}
    )


def test_substring_dedup_removes_quoted_passage_and_updates_n_chars(outputs):
    (changed,) = (
        row for row in outputs["substring_dedup"] if row not in outputs["near_dedup"]
    )
    assert changed["text"] == f"{make_text('before', 50)} {make_text('after', 40)}"
    assert changed["n_chars"] == len(changed["text"])


def test_mix_is_upsampled_by_50_percent_and_fully_packed(outputs, encode):
    input_word_counts = [len(words(row["text"])) for row in outputs["substring_dedup"]]
    mixed_word_counts = [len(words(row["text"])) for row in outputs["source_mixing"]]
    assert sum(mixed_word_counts) == pytest.approx(
        1.5 * sum(input_word_counts), abs=max(input_word_counts)
    )
    packed_token_count = sum(chunk["length"] for chunk in outputs["packing"])
    assert packed_token_count == sum(
        len(encode(row["text"])) for row in outputs["source_mixing"]
    )


def test_stages_before_packing_preserve_all_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert all(
            list(row) == [*corpora.SCHEMA.names, *corpora.CLASHING_NAMES]
            for row in outputs[name]
        )
        assert all(row == corpora.with_clashing_fields(row) for row in outputs[name])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
