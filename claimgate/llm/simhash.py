"""128-bit SimHash fingerprints and the search for close ones, in built-in expressions only.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling" (2007). A fingerprint is two bigint columns, `high` and `low`.
"""

import math
from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.llm.corpus import sanitize_text, words
from claimgate.llm.shuffles import join_groups, summarize_groups
from claimgate.scratch import materialize

BITS = 128
HALF_COLUMNS = ["high", "low"]

HAMMING_RADIUS = 6

FULL_WEIGHT = 12
"""A term weighs its length, up to this. Long words are the rare ones, and no corpus statistic can shift a length."""

TILE_SIZE = 512
"""A crowded bucket of a block table is cut into tiles of about this many fingerprints."""

_LANE_BITS = 32
_LANE_LSB_MASK = 1 << _LANE_BITS | 1


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The `keys` of each row with the fingerprint of its `text`. Rows that repeat in both give one row.

    The terms are a text's distinct words, in lower case. Each votes with its weight for the bits of its hash, and a
    tied bit is 0, so a null or blank text has only zeros. Other columns are ignored.
    """
    terms = F.explode_outer(F.array_distinct(words(F.lower("text")))).alias("term")
    names = [f"key_{number}" for number in range(len(keys))]
    texts = docs.select(*keys, sanitize_text(), F.xxhash64(sanitize_text())).toDF(
        *names, "text", "text_hash"
    )
    voters = texts.select(*names, "text_hash", terms).withColumns(
        {
            "weight": F.least(F.length(F.nvl("term", F.lit(""))), F.lit(FULL_WEIGHT)),
            **{
                half: F.xxhash64(F.lit(number), "term")
                for number, half in enumerate(HALF_COLUMNS)
            },
        }
    )
    # Each sum counts the votes for two bits, one in either lane. A text's terms add up before the shuffle.
    votes = (
        F.expr(
            f"sum((shiftright({half}, {bit}) & {_LANE_LSB_MASK}) * weight) AS {half}_{bit}"
        )
        for half in HALF_COLUMNS
        for bit in range(_LANE_BITS)
    )
    counted = voters.groupBy(*names, "text_hash").agg(
        F.sum("weight").alias("turnout"), *votes
    )
    return counted.select(*names, *map(_majority_bits, HALF_COLUMNS)).toDF(
        *keys, *HALF_COLUMNS
    )


def _majority_bits(half: str) -> Column:
    def elect(votes: Column, bit: Column) -> Column:
        lanes = (votes.bitwiseAND(2**_LANE_BITS - 1), F.shiftright(votes, _LANE_BITS))
        lower, upper = ((2 * lane > F.col("turnout")).cast("bigint") for lane in lanes)
        return F.call_function("shiftleft", lower + F.shiftleft(upper, _LANE_BITS), bit)

    elected = F.transform(
        F.array(*(f"{half}_{bit}" for bit in range(_LANE_BITS))), elect
    )
    return F.aggregate(
        elected, F.lit(0).cast("bigint"), lambda bits, more: bits.bitwiseOR(more)
    )


def as_hex(fingerprint: Column) -> Column:
    """A struct with `high` and `low` as 32 lower-case hexadecimal digits."""
    return F.format_string("%016x%016x", *(fingerprint[half] for half in HALF_COLUMNS))


def hamming_distance(one: Column, other: Column) -> Column:
    """The Hamming distance of two structs with `high` and `low`."""
    high, low = (
        F.bit_count(one[half].bitwiseXOR(other[half])) for half in HALF_COLUMNS
    )
    return high + low


def estimate_cosine_similarity(one: Column, other: Column) -> Column:
    """The estimated cosine of two texts' term vectors, from 0 for unrelated texts to 1 for equal fingerprints."""
    return F.greatest(
        F.cos(hamming_distance(one, other) * (math.pi / BITS)), F.lit(0.0)
    )


def find_neighbours_within_radius(
    prints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Distinct fingerprints with lists of all the others that are `near`: at most `radius` bits away.

    A fingerprint with neighbours has one or more rows, which together name each of them once. Documents with equal
    fingerprints aren't expanded into pairs.

    The bits are cut into radius + 2 blocks. Close fingerprints agree in at least two, so one table is keyed on each
    choice of two blocks, and only fingerprints with equal keys are compared.
    """
    masks = _table_masks(radius)
    tables = materialize(prints.select(*HALF_COLUMNS).dropna().distinct()).select(
        F.struct(*HALF_COLUMNS).alias("print"),
        F.posexplode(masks).alias("table", "mask"),
    )
    key_bits = (
        F.col("print")[half].bitwiseAND(F.col("mask")[half]) for half in HALF_COLUMNS
    )
    keyed = tables.select(
        "print", "table", F.xxhash64("table", *key_bits).alias("block_key")
    )
    crowded = join_groups(
        keyed,
        summarize_groups(keyed, "block_key").filter("members > 1"),
        "block_key",
        ["print"],
    )

    tiles = F.ceil(F.col("members") / TILE_SIZE)
    tile, partner = F.col("tile"), F.col("partner")
    cells = (
        crowded.withColumn("tile", F.pmod(F.xxhash64("print"), tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .groupBy(
            "block_key", "table", F.least(tile, partner), F.greatest(tile, partner)
        )
        .agg(
            F.collect_list(F.when(tile <= partner, F.col("print"))).alias("ones"),
            F.collect_list(F.when(tile >= partner, F.col("print"))).alias("others"),
            F.bool_and(tile == partner).alias("is_one_tile"),
        )
    )

    def scan(askers: str, asked: str) -> Column:
        def is_found_here(one: Column, other: Column) -> Column:
            # Of all the tables in which two fingerprints meet, only the first reports them.
            met_before = F.exists(
                F.slice(masks, 1, F.col("table")),
                lambda mask: _masked_bits_match(one, other, mask),
            )
            return hamming_distance(one, other).between(1, radius) & ~met_before

        def with_neighbours(one: Column) -> Column:
            return one.withField(
                "near", F.filter(asked, lambda other: is_found_here(one, other))
            )

        return F.filter(
            F.transform(askers, with_neighbours), lambda one: F.size(one["near"]) > 0
        )

    back = F.when(F.col("is_one_tile"), F.array()).otherwise(scan("others", "ones"))
    return cells.select(F.inline(F.concat(scan("ones", "others"), back)))


def _masked_bits_match(one: Column, other: Column, mask: Column) -> Column:
    high, low = (
        one[half].bitwiseXOR(other[half]).bitwiseAND(mask[half]) == 0
        for half in HALF_COLUMNS
    )
    return high & low


def _table_masks(radius: int) -> Column:
    """For each table, the bits of its two blocks."""
    if not 0 <= radius <= BITS - 2:
        raise ValueError(f"the radius must lie between 0 and {BITS - 2}")
    bounds = [BITS * number // (radius + 2) for number in range(radius + 3)]
    blocks = [2**stop - 2**start for start, stop in pairwise(bounds)]
    masks = [
        (one | other).to_bytes(BITS // 8) for one, other in combinations(blocks, 2)
    ]
    halves = (
        [int.from_bytes(half, signed=True) for half in (mask[:8], mask[8:])]
        for mask in masks
    )
    return F.array(
        *(
            F.expr(f"named_struct('high', {high}L, 'low', {low}L)")
            for high, low in halves
        )
    )
