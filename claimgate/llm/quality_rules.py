"""Quality rules whose cutoffs adapt to each language and source. Everything here runs in built-in expressions.

Words are longer in German than in English, and source code has more symbols than news. So each signal is sketched
per language and source over the whole corpus, and a document fails if it lies far outside the quartiles of its
peers (Tukey's fences). Unlike a cut at a fixed percentile, that takes nothing from a group that is clean.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions.columns import evaluate_once
from claimgate.llm import quantile_sketches
from claimgate.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    nest_row,
    document_key_columns,
    unnest_row,
    sanitize_text,
    words,
)
from claimgate.operators.joins import lookup_join
from claimgate.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

MIN_GROUP_SIZE = 100
"""A smaller group is judged by the merged sketches of its language, and a smaller language by those of the corpus."""

IQR_MULTIPLIER = 3.0
"""How many interquartile ranges a signal may lie beyond a quartile."""

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that is suspect when it is high, and if `has_floor` also when it is low."""

    numerator: str
    denominator: str
    min_range: float
    """Stands in for a smaller interquartile range. Most clean texts have no symbol, yet one symbol isn't junk."""
    has_floor: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


QUALITY_SIGNALS = {
    "word_length": QualitySignal(
        "word_chars", "n_words", min_range=0.5, has_floor=True
    ),
    "symbols": QualitySignal("n_symbols", "n_words", min_range=0.03),
    "non_letters": QualitySignal("n_non_letters", "word_chars", min_range=0.06),
    "capitals": QualitySignal("n_capitals", "word_chars", min_range=0.05),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", min_range=0.15),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", min_range=0.12),
}


def assess_quality(
    docs: DataFrame,
    signals: Mapping[str, QualitySignal] = QUALITY_SIGNALS,
    min_peers: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """One row per input row: `doc_id`, the `COUNTS`, `base_failed`, `kept`, and the signals that are `outlying`.

    A text fails the base rules anywhere if it has under `MIN_WORDS` words, as null and empty ones do, or if over
    `MAX_REPEAT_PERCENT` of them are repeats. A null `lang` or `source` is a value like any other, every row counts
    towards the sketches, and a signal right on a fence passes. Other columns are ignored.
    """
    return _evaluate_rules(docs, signals, min_peers).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outlying"
    )


def filter_by_quality(
    docs: DataFrame,
    signals: Mapping[str, QualitySignal] = QUALITY_SIGNALS,
    min_peers: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """The rows, with all their columns, that `assess` keeps."""
    keys = [*DOCUMENT_KEY, "peers"]
    rejected = (
        _evaluate_rules(docs, signals, min_peers)
        .filter("NOT kept")
        .select(*keys, "kept")
        .distinct()
    )
    keyed = nest_row(
        docs,
        *document_key_columns(),
        _null_safe_join_key("lang", "source").alias("peers"),
    )
    return unnest_row(
        lookup_join(keyed, rejected, keys, ["rank"]).filter(F.isnull("kept"))
    )


def text_counts(text: Column) -> Column:
    """A struct of the counts that the signals are made of.

    `n_dup_lines` counts lines with a word that equal an earlier line. `n_repeat_words` counts the words in runs of
    three that the text has more than once, their first occurrence included.
    """

    def count(own_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(own_words),
            "word_chars": F.length(F.array_join(own_words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D\p{M}]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(own_words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        words(text),
        lambda own_words: evaluate_once(
            lines_with_words, lambda lines: count(own_words, lines)
        ),
    )


def _count_repeated_words(own_words: Column) -> Column:
    def triple(word: Column, at: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, own_words[at + 1], own_words[at + 2]).alias("words"),
            at.alias("at"),
        )

    def covered(ordered: Column) -> Column:
        def recurs(own: Column, place: Column) -> Column:
            before, after = (F.get(ordered, place + step)["words"] for step in (-1, 1))
            return (own["words"] == before) | (own["words"] == after)

        places = F.transform(
            F.filter(ordered, recurs), lambda own: F.sequence(own["at"], own["at"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(places)))

    first_words = F.slice(own_words, 1, F.greatest(F.size(own_words) - 2, F.lit(0)))
    return evaluate_once(F.sort_array(F.transform(first_words, triple)), covered)


def _null_safe_join_key(*columns: str) -> Column:
    """A join key in which nulls match."""
    return F.to_json(F.struct(*columns))


def _evaluate_rules(
    docs: DataFrame, signals: Mapping[str, QualitySignal], min_peers: int
) -> DataFrame:
    groups = [
        _null_safe_join_key("lang").alias("language"),
        _null_safe_join_key("lang", "source").alias("peers"),
    ]
    counts = F.inline(F.array(evaluate_once(sanitize_text(), text_counts)))
    measured = materialize(
        docs.select("doc_id", *document_key_columns(), *groups, counts)
    )

    values = F.create_map(
        *(
            part
            for name, signal in signals.items()
            for part in (F.lit(name), signal.value)
        )
    )
    by_signal = measured.select(
        "language", "peers", F.explode(values).alias("signal", "value")
    )
    sketches = materialize(
        quantile_sketches.build_sketch(
            by_signal, ["language", "peers", "signal"], "value"
        )
    )
    fenced = lookup_join(
        measured,
        _resolve_group_bounds(sketches, signals, min_peers),
        ["peers"],
        DOCUMENT_KEY,
    )

    beyond = (
        F.when(~s.value.between(F.col(f"min_{name}"), F.col(f"max_{name}")), name)
        for name, s in signals.items()
    )
    outlying = F.array_compact(F.array(*beyond))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    kept = ~base_failed & (F.size(outlying) == 0)
    return fenced.withColumns(
        {"base_failed": base_failed, "kept": kept, "outlying": outlying}
    )


def _resolve_group_bounds(
    sketches: DataFrame, signals: Mapping[str, QualitySignal], min_peers: int
) -> DataFrame:
    """The fences for each group of `peers`: its own, or else its language's, or else those of the corpus."""
    names = [f"{end}_{name}" for name in signals for end in ("min", "max")]
    of_corpus = _compute_outlier_bounds(sketches, [], signals).first()
    of_languages = _compute_outlier_bounds(sketches, ["language"], signals).filter(
        F.col("documents") >= min_peers
    )
    of_languages = of_languages.select(
        "language", *(F.col(name).alias(f"wider_{name}") for name in names)
    )
    own = lookup_join(
        materialize(_compute_outlier_bounds(sketches, ["language", "peers"], signals)),
        of_languages,
        ["language"],
        ["peers"],
    )
    is_large = F.col("documents") >= min_peers
    chosen = (
        F.coalesce(F.when(is_large, F.col(n)), f"wider_{n}", F.lit(of_corpus[n])).alias(
            n
        )
        for n in names
    )
    return own.select("peers", *chosen)


def _compute_outlier_bounds(
    sketches: DataFrame, keys: list[str], signals: Mapping[str, QualitySignal]
) -> DataFrame:
    merged = quantile_sketches.merge(sketches, [*keys, "signal"])
    lower, upper = F.col("lower"), F.col("upper")
    fences = []
    for name, signal in signals.items():
        reach = IQR_MULTIPLIER * F.greatest(upper - lower, F.lit(signal.min_range))
        is_own = F.col("signal") == name
        fences.append(
            F.max(F.when(is_own, lower - reach if signal.has_floor else 0.0)).alias(
                f"min_{name}"
            )
        )
        fences.append(F.max(F.when(is_own, upper + reach)).alias(f"max_{name}"))
    quartiles = quantile_sketches.estimate_quantiles(
        merged, [*keys, "signal"], lower=0.25, upper=0.75
    )
    return quartiles.groupBy(*keys).agg(F.max("count").alias("documents"), *fences)
