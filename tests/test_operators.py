"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from spokehouse.operators import pairs, running
from spokehouse.operators.components import connected_components
from spokehouse.operators.hierarchy import compute_root_paths, compute_subtree_totals
from spokehouse.operators.joins import exclude_groups, within
from spokehouse.operators.pairs import find_repeated_pairs
from spokehouse.operators.periods import lookup_as_of
from spokehouse.operators.profile import profile_tables
from spokehouse.operators.skew import hot_keys
from tests.comparison import assert_same_rows
from tests.edge_data import NAN


def test_within_and_exclude_groups_are_null_safe(frame):
    df = frame([(1, "a"), (None, "b"), (2, "c")], "key int, value string")
    groups = df.where("value < 'c'").select("key")
    assert_same_rows(within(df, groups), [(1, "a"), (None, "b")])
    assert_same_rows(exclude_groups(df, groups), [(2, "c")])


def test_detects_hot_keys_including_null(spark):
    keys = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert set(hot_keys(keys, "key")) == {-1, None}
    assert hot_keys(keys.where("key >= 0"), "key") == []


def test_profile_normalizes_nan_and_signed_zero_and_includes_empty_tables(frame):
    df = frame(
        [(NAN, "a"), (NAN, "A"), (0.0, None), (-0.0, "a")], "x double, `y.z` string"
    )
    assert_same_rows(
        profile_tables({"full": df, "empty": df.select("x").limit(0)}, "table"),
        [("full", "x", 4, 0, 2), ("full", "y.z", 4, 1, 2), ("empty", "x", 0, 0, 0)],
    )


def test_profile_counts_distinct_integers_exactly(frame):
    values = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    df = frame([(value,) for value in [*values, *values, None]], "x long")
    assert_same_rows(profile_tables({"t": df}, "table"), [("t", "x", 19, 1, 9)])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_as_of_returns_effective_version(frame, how):
    rng = random.Random(6)
    days = [date(2024, 1, day) for day in range(1, 12)]
    versions = [
        (key, day, rng.choice([None, 1, 2, 3]))
        for key in (1, 2, 3)
        for day in rng.sample(days, key * 2)
    ]
    rows = [(key, day) for key in (None, 1, 2, 3, 4) for day in (None, *days)]

    def get_value_as_of(key, day):
        candidates = [
            (valid_from, value)
            for k, valid_from, value in versions
            if k == key and day and valid_from <= day
        ]
        return max(candidates)[1] if candidates else None

    history = frame(versions, "key int, valid_from date, value int")
    result = lookup_as_of(frame(rows, "key int, day date"), "day", history, "key", how)
    assert_same_rows(
        result,
        [
            (*row, get_value_as_of(*row))
            for row in rows
            if how == "left" or row[0] in (1, 2, 3)
        ],
    )


@pytest.mark.parametrize("descending", [(), ("position",)])
def test_running_aggregates_cross_block_boundaries(frame, configure, descending):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), n, rng.choice([None, *range(-9, 9)]))
        for n in range(300)
    ]
    ordered = running.sort_into_blocks(
        frame(rows, "group int, position int, value int"),
        ["position"],
        ["group"],
        descending,
    )
    assert ordered.blocks.where("group = 1").select("_block").distinct().count() > 2

    def compute_expected_row(group, position, value):
        lower = [v for g, p, v in rows if g == group and p < position and v is not None]
        higher = [
            v for g, p, v in rows if g == group and p > position and v is not None
        ]
        preceding, following = (higher, lower) if descending else (lower, higher)
        return (
            group,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    result = ordered.with_preceding(
        total=running.running_sum("value"), peak=running.running_max("value")
    )
    assert_same_rows(
        result.with_following(low=running.running_min("value")).rows,
        [compute_expected_row(*row) for row in rows],
    )


def _build_hierarchies() -> dict[str, dict[int, int | None]]:
    rng = random.Random(2)
    cycle_sizes = {0: 1, 10: 2, 20: 8, 40: 13}
    cycles = {
        start + n: start + (n + 1) % size
        for start, size in cycle_sizes.items()
        for n in range(size)
    }
    return {
        "deep chain": {n: n - 1 for n in range(70)},
        "rings with tails": {
            **cycles,
            **{100 + n: 101 + n for n in range(9)},
            109: 23,
            200: 0,
            300: None,
        },
        "random": {n: rng.choice([None, *range(130)]) for n in range(120)},
        "empty": {},
    }


def _get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize(
    "parents", _build_hierarchies().values(), ids=_build_hierarchies()
)
def test_root_paths(frame, parents):
    paths = {node: _get_ancestor_path(parents, node) for node in parents}
    expected = [
        (node, None if parents[path[-1]] in parents else path[::-1])
        for node, path in paths.items()
    ]
    assert_same_rows(
        compute_root_paths(frame(list(parents.items()), "id long, parent long")),
        expected,
    )


@pytest.mark.parametrize(
    "parents", _build_hierarchies().values(), ids=_build_hierarchies()
)
def test_subtree_totals(frame, parents):
    subtrees = {
        node: [other for other in parents if node in _get_ancestor_path(parents, other)]
        for node in parents
    }
    nodes = frame(list(parents.items()), "id long, parent long").withColumn(
        "amount", col("id") / 2
    )
    expected = [
        (node, node / 2, len(subtree), sum(subtree) / 2)
        for node, subtree in subtrees.items()
    ]
    assert_same_rows(compute_subtree_totals(nodes), expected)


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(999, n) for n in range(300, 400)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(frame(edges, "node long, neighbour long")), expected
    )


@pytest.mark.parametrize("block_items", [1, 4, 1000])
def test_repeated_pairs_are_exact_for_any_block_size(frame, block_items):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [50, 40, 40, 12, *[1, 2, 3, 5] * 20]
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = frame(
        [(n, item) for n, items in enumerate(baskets) for item in items],
        "basket long, item long",
    )
    expected = [(*pair, count) for pair, count in counts.items() if count > 1]
    assert_same_rows(find_repeated_pairs(basket_items, block_items), expected)


def test_single_large_basket_is_not_exploded_into_pairs(spark, frame):
    large_basket = spark.range(300_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    basket_items = large_basket.union(
        frame([(1, 5), (1, 6), (1, -1)], "basket long, item long")
    )
    assert_same_rows(find_repeated_pairs(basket_items), [(5, 6, 2)])


def test_identical_large_baskets_do_not_generate_redundant_pairs(spark, monkeypatch):
    captured_dfs, count_pairs = [], pairs._counted
    monkeypatch.setattr(
        pairs, "_counted", lambda df: captured_dfs.append(df) or count_pairs(df)
    )
    repeated = find_repeated_pairs(
        spark.range(60 * 257).selectExpr("id % 60 AS basket", "id div 60 AS item")
    )
    assert repeated.groupBy("baskets").count().collect() == [(60, 257 * 256 // 2)]
    assert captured_dfs[0].count() == 59 * 257 * 256 // 2


def test_large_basket_overlap_is_distributed_across_partitions(spark):
    overlap = spark.range(3000).selectExpr(
        "id div 3000 AS basket", "id AS item", "3000 AS size"
    )
    partition_sizes = dict(
        pairs._pairs_by_blocks(overlap, 256)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ).values()
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
