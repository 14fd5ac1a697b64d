"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from spokehouse.llm import voronoi
from spokehouse.llm.jaccard import drop_near_duplicates, jaccard_join
from spokehouse.storage.scratch import Scratch
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    find_connected_components,
    generate_corpus_with_duplicates,
    apply_random_edits,
    generate_random_words,
    words,
)


def get_shingles(text, shingle_size):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[pos : pos + shingle_size])
        for pos in range(max(len(tokens) - shingle_size + 1, 1))
    } - {()}


def find_similar_pairs(sets, threshold_percent):
    def is_similar(left, right):
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    return [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if is_similar(sets[a], sets[b])
    ]


def brute_force_clusters(rows, shingle_size=5, threshold_percent=80):
    shingle_sets = {doc_id: get_shingles(text, shingle_size) for doc_id, text in rows}
    edges = find_similar_pairs(shingle_sets, threshold_percent)
    components = find_connected_components(shingle_sets, edges)
    degrees = Counter(itertools.chain(*edges))
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_sliding_window_sets(count):
    """Generate sets of consecutive integers, each similar only to its neighbours, so pivots can partition them."""
    rng = random.Random(5)
    starts = rng.sample(range(count * 2), count)
    return {
        node: set(range(start % 90, start % 90 + 30 + start // 90))
        for node, start in enumerate(starts)
    }


def test_matches_brute_force(frame):
    rows = generate_corpus_with_duplicates(1)
    assert_same_rows(
        jaccard_join(frame(rows, DOCS_SCHEMA).repartition(3)),
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 55)])
def test_counts_each_edge_once_with_small_task_limits(frame, tiny_tasks, size, percent):
    rows = generate_corpus_with_duplicates(2, families=4)
    result_df = jaccard_join(
        frame(rows, DOCS_SCHEMA).repartition(5), size, percent / 100
    )
    assert_same_rows(result_df, brute_force_clusters(rows, size, percent))


def test_local_join_partitions_region_and_counts_each_edge_once(monkeypatch):
    sets = generate_sliding_window_sets(500)
    sizes = []
    original_fn = voronoi._divide
    monkeypatch.setattr(
        voronoi,
        "_divide",
        lambda table, radius: sizes.append(len(table)) or original_fn(table, radius),
    )
    rows = [
        {"digest": b"", "node": node, "copies": 1, "items": list(items)}
        for node, items in sets.items()
    ]
    members = pa.Table.from_pylist(rows).append_column(
        "marks", pa.array([[]] * len(rows), pa.list_(pa.int64()))
    )
    result = voronoi._join_in_task(members, Fraction(9, 10)).to_pylist()
    assert {row["node"]: row["n_links"] for row in result} == Counter(
        itertools.chain(*find_similar_pairs(sets, 90))
    )
    assert len(sizes) > 1 and max(sizes[1:]) < sizes[0] / 2


def test_distributed_join_partitions_large_region_recursively(
    spark, frame, monkeypatch
):
    sets = generate_sliding_window_sets(400)
    calls = []
    original_fn = voronoi._moved_into
    monkeypatch.setattr(voronoi, "TASK_MEMBERS", 30)
    monkeypatch.setattr(
        voronoi,
        "_moved_into",
        lambda members, cells: calls.append(1) or original_fn(members, cells),
    )
    rows = [
        (0, b"%d" % node, node, 1, list(items), len(items), [])
        for node, items in sets.items()
    ]
    schema = "region long, digest binary, node long, copies long, items array<long>, size long, marks array<long>"
    result_df = voronoi.join_regions(
        frame(rows, schema), Fraction(19, 20), Scratch(spark)
    )
    assert dict(result_df.groupBy("node").sum("n_links").collect()) == Counter(
        itertools.chain(*find_similar_pairs(sets, 95))
    )
    assert len(calls) > 1


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(frame):
    rng = random.Random(3)
    short_doc = [f"w{i}" for i in range(14)]
    long_doc = generate_random_words(rng, 60_000)
    texts = [
        short_doc,
        short_doc[:12],
        ["x", *short_doc[3:]],
        long_doc,
        apply_random_edits(rng, long_doc, 9),
        long_doc[:45_000] + generate_random_words(rng, 15_000),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_clusters(rows)
    assert [component for _, _, component, _ in expected] == [0, 0, 2, 3, 3, 5]
    assert_same_rows(jaccard_join(frame(rows, DOCS_SCHEMA)), expected)


def test_handles_null_ids_duplicate_rows_and_column_collisions(frame):
    rows = [
        (2, "a b c", 1, 1),
        (2, "a b c", 1, 1),
        (None, "a b c", 2, 2),
        (7, "A B C", 3, 3),
        (9, None, None, 4),
    ]
    docs = frame(rows, f"{DOCS_SCHEMA}, id int, component_id int")
    expected = [
        (2, 1, 2, 2),
        (2, 1, 2, 2),
        (None, 1, None, 0),
        (7, 1, 2, 2),
        (9, 0, 9, 0),
    ]
    assert_same_rows(jaccard_join(docs), expected)
    assert_same_rows(drop_near_duplicates(docs), [rows[0], rows[2], rows[4]])


def test_empty_table(frame):
    assert jaccard_join(frame([], DOCS_SCHEMA)).collect() == []
