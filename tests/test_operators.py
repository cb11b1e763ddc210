"""Tests that the skew-resistant operators match their reference implementations."""

import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimgate.operators import dedupe, groups, joins, quantiles
from claimgate.operators.graphs import Forest, connected_components
from claimgate.operators.groups import GroupedWindow
from claimgate.operators.membership import BloomFilter
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with one hot key on a third of the rows, plus many null keys and values."""
    return spark.range(-300, 600).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 4 > 0 OR id < 0 THEN concat('k', id % 97) END AS key",
        "id AS place",
        "IF(id % 5 = 0 OR id BETWEEN 100 AND 250, NULL, pmod(hash(id), 100)) AS value",
    )


@pytest.mark.parametrize(
    "cut",
    [
        lambda df: GroupedWindow.by_range(df, ["key"], "place"),
        lambda df: GroupedWindow.by_range(df, ["key"], "place", count=1),
        lambda df: GroupedWindow.by_sample(df, ["key"], ["place"]),
        lambda df: GroupedWindow.by_sample(
            df, ["key"], ["place"], like=df.filter("place > 400")
        ),
        lambda df: GroupedWindow.by_sample(df, ["key"], ["place"], count=1),
    ],
    ids=["range", "one range", "sample", "misleading sample", "whole"],
)
def test_grouped_window_matches_native_window_functions(skewed, small_blocks, cut):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("place")
    pairs = {
        "before": (groups.previous("value"), F.lag("value").over(ordered_window)),
        "after": (groups.following("value"), F.lead("value").over(ordered_window)),
        "so_far": (groups.running_sum("value"), F.sum("value").over(ordered_window)),
        "highest": (groups.running_max("value"), F.max("value").over(ordered_window)),
        "lowest": (groups.running_min("value"), F.min("value").over(ordered_window)),
        "number": (groups.row_number(), F.row_number().over(ordered_window)),
        "overall": (groups.group_sum("value"), F.sum("value").over(key_window)),
        "least": (groups.group_min("value"), F.min("value").over(key_window)),
    }
    actual_df = (
        cut(skewed)
        .with_columns(**{name: scan for name, (scan, _) in pairs.items()})
        .rows
    )
    assert_same_rows(
        actual_df,
        collect_rows(
            skewed.withColumns({name: native for name, (_, native) in pairs.items()})
        ),
    )


def test_by_sample_splits_only_hot_keys_into_balanced_blocks(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 1000)
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 4) AS key", "0 AS tied", "hash(id) AS place"
    )
    sizes_df = (
        GroupedWindow.by_sample(df, ["key"], ["tied", "place"])
        .blocked.groupBy("key", "_block")
        .count()
    )
    blocks = sizes_df.filter("_block IS NOT NULL").collect()
    assert {block.key for block in blocks} == {-1}
    assert max(block["count"] for block in blocks) < 2000


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_lookup_join_matches_left_join(spark, skewed, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    lookup_df = (
        skewed.filter("key NOT LIKE '%1' OR key IS NULL")
        .groupBy("key")
        .agg(F.max("place").alias("last"))
    )
    assert_same_rows(
        joins.lookup_join(skewed, lookup_df, ["key"], ["place"]),
        collect_rows(skewed.join(lookup_df, "key", "left")),
    )


def test_order_statistics_match_standard_library(spark):
    rng = random.Random(5)
    samples = {
        size: [
            rng.choice([0.0, 7.0, rng.uniform(-50, 50), 1e9 + rng.random(), -1e-9])
            for _ in range(size)
        ]
        for size in range(1, 41)
    }
    rows = [
        (size, value) for size, values in samples.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, (0, None)], "size int, value double")
    actual_df = (
        quantiles.rank_values(df, ["size"], "value")
        .groupBy("size")
        .agg(
            quantiles.median("value").alias("median"),
            quantiles.nearest_rank("value", 95).alias("p95"),
            quantiles.exclusive_decile("value", 9).alias("p90"),
        )
    )
    expected = [
        {
            "size": size,
            "median": statistics.median(values),
            "p95": sorted(values)[math.ceil(95 * size / 100) - 1],
            "p90": statistics.quantiles(values, n=10)[8] if size > 1 else None,
        }
        for size, values in samples.items()
    ]
    assert_same_rows(
        actual_df, [*expected, {"size": 0, "median": None, "p95": None, "p90": None}]
    )


@pytest.mark.parametrize("batch_rows", [None, 5, joins.MAX_BROADCAST_KEYS + 1])
def test_get_new_records_returns_same_rows_with_and_without_broadcast(
    spark, batch_rows
):
    batch_df = spark.createDataFrame(
        [("a", 2), ("a", 1), ("A", 3), ("b", 4), ("b ", 5)], "key string, place int"
    )
    stored_df = spark.createDataFrame([("b",), ("b",), (None,)], "key string")
    new_df = dedupe.get_new_records(
        batch_df,
        joins.narrow_to(stored_df, batch_df, ["key"], batch_rows),
        ["key"],
        ["place"],
    )
    assert sorted(map(tuple, new_df.collect())) == [("A", 3), ("a", 1), ("b ", 5)]


@pytest.mark.parametrize("length", [1, 4, 5, 16, 17, 3000])
def test_trace_resolves_chain_in_logarithmic_passes(spark, length):
    forest = Forest.trace(
        spark.range(length).selectExpr("id AS node", "id - 1 AS parent", "2L AS weight")
    )
    expected = [
        {"node": n, "root": 0, "depth": n, "path_weight": 2 * n + 2}
        for n in range(length)
    ]
    assert_same_rows(forest.nodes, expected)
    assert len(forest.passes) <= math.log(length, 4) + 1
    ancestors = forest.ancestors(forest.nodes.filter(F.col("node") == length * 2 // 3))
    assert sorted(row.node for row in ancestors.collect()) == list(
        range(length * 2 // 3 + 1)
    )


def test_trace_handles_high_fan_out_node(spark, small_blocks):
    forest = Forest.trace(
        spark.range(300).selectExpr(
            "id AS node", "least(id - 1, 5) AS parent", "1L AS weight"
        )
    )
    expected = [
        {"node": n, "root": 0, "depth": min(n, 6), "path_weight": min(n, 6) + 1}
        for n in range(300)
    ]
    assert_same_rows(forest.nodes, expected)
    assert sorted(
        row.node for row in forest.ancestors(forest.nodes.filter("node = 99")).collect()
    ) == [*range(6), 99]


def test_trace_does_not_join_entire_deep_forest_in_every_pass(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 1000)
    length = 5000
    original_add_to = joins.LookupTable.add_to
    joined_row_counts = []

    def record_row_count(table, rows, spread):
        joined_row_counts.append(rows.count())
        return original_add_to(table, rows, spread)

    monkeypatch.setattr(joins.LookupTable, "add_to", record_row_count)
    forest = Forest.trace(
        spark.range(length).selectExpr("id AS node", "id - 1 AS parent", "2L AS weight")
    )
    assert sum(joined_row_counts) < 10 * length
    expected = [
        {"node": n, "root": 0, "depth": n, "path_weight": 2 * n + 2}
        for n in range(length)
    ]
    assert_same_rows(forest.nodes, expected)


def test_splitting_forest_preserves_roots_branches_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(groups, "BLOCK_ROWS", 40)
    rng = random.Random(5)
    parents = {n: n - rng.choice([1, 1, 1, 3]) for n in range(500)}
    parents |= {n: rng.choice([None, -n, n - 1]) for n in range(500, 700)}
    paths = {}
    for node, parent in parents.items():
        paths[node] = [node, *paths.get(parent, [])]
    unrooted = (
        {n: n ^ 1 for n in range(700, 720)}
        | {n: n - 20 for n in range(720, 900)}
        | {900: 900}
    )
    rows = [(node, parent, node) for node, parent in (parents | unrooted).items()]
    forest = Forest.trace(
        spark.createDataFrame(rows, "node long, parent long, weight long")
    )
    expected = [
        {"node": n, "root": path[-1], "depth": len(path) - 1, "path_weight": sum(path)}
        for n, path in paths.items()
    ]
    expected += [
        {"node": n, "root": None, "depth": None, "path_weight": None} for n in unrooted
    ]
    assert_same_rows(forest.nodes, expected)
    leaves = list({path[-1]: node for node, path in paths.items()}.values())
    ancestors = forest.ancestors(forest.nodes.filter(F.col("node").isin(leaves)))
    assert sorted(row.node for row in ancestors.collect()) == sorted(
        n for leaf in leaves for n in paths[leaf]
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    components = dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    )
    assert components == dict.fromkeys(range(1, 400), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )


def test_bloom_filter_is_compact_with_few_false_positives_and_no_false_negatives(
    spark, folder, tmp_path
):
    keys_df = spark.range(400_000).selectExpr(
        "id < 200000 AS known", "concat('evt-', id) AS key"
    )
    BloomFilter(folder).build(keys_df.filter("known"), "key")
    membership_df = BloomFilter(folder).with_answer(keys_df, "key", "seen")
    positive_rates = dict(
        membership_df.groupBy("known").agg(F.avg(F.col("seen").cast("int"))).collect()
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.012
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 3.2 * 200_000
    )
