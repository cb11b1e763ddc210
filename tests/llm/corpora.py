"""Builders for small test corpora. All text is synthetic, including the low-quality and corrupted samples."""

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
CLASHING_NAMES = [
    *(
        "row",
        "rank",
        "text_hash",
        "item",
        "size",
        "count",
        "weight",
        "value",
        "members",
        "bucket",
        "col",
    ),
    *(
        "ids",
        "start",
        "length",
        "score",
        "kept",
        "copies",
        "peers",
        "spans",
        "cut",
        "stays",
        "high",
        "_salt",
        "a.b",
    ),
]
_SYLLABLES = ["ka", "lo", "mi", "ré", "su", "ta", "ven", "dor", "ßi", "an", "el", "o"]


def make_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([*[""] * 9, ",", "."]) for word in random_words)


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    tokens = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def shingles(text: str | None) -> Counter:
    tokens = [word.lower() for word in words(text)]
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    )


def components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component, using brute-force pairwise comparison."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def make_documents(texts: Sequence[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in each column, blank and very long text, odd whitespace, duplicate IDs and rows."""
    return [
        make_document(1000, None),
        make_document(1001, ""),
        make_document(1002, " \n\t\r\n"),
        make_document(1003, "one", lang=None),
        make_document(1004, "two words", source=None),
        make_document(
            1005,
            "  a b \v c\fd\r\n😀 é 語 \x00 ^ <|endoftext|> it's 12,5! \n",
            lang=None,
            source=None,
        ),
        make_document(1006, make_text("long", 30_000)),
        make_document(1007, "z" * 20_000),
        make_document(1008, make_text("first of an id", 70)),
        make_document(1008, make_text("second of an id", 70)),
        *[make_document(1009, make_text("repeated", 60))] * 3,
        make_document(None, make_text("without id", 80)),
        make_document(None, None, None, None),
        make_document(-(2**63), make_text("least id", 55)),
    ]


def make_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).coalesce(3)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns. Each value is the column's name."""
    return docs_df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def with_clashing_fields(row: dict) -> dict:
    return row | {name: name for name in CLASHING_NAMES}
