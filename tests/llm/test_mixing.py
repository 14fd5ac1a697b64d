"""Test source mixing against the Poisson distribution."""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from spokehouse.llm.mixing import mix_sources
from tests.llm.corpora import DOCS_SCHEMA


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        when(col("id") < 9000, "web")
        .when(col("id") < 9900, "books")
        .when(col("id") < 9998, "code")
    )
    return spark.range(10_000).select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def poisson_quantile(rate, probability):
    pmf = (
        math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        for count in itertools.count()
    )
    return next(
        count
        for count, cdf in enumerate(itertools.accumulate(pmf))
        if cdf > probability
    )


def test_sample_counts_match_poisson_quantiles_at_low_and_high_rates(docs):
    mixed_df = mix_sources(docs, {"web": 2, "books": 3, None: 5, "absent": 7}, seed=3)
    rates = {"web": 2000 / 9000, "books": 3000 / 900, None: 5000 / 2}
    hashed_rows = docs.select("doc_id", "source", xxhash64("doc_id", lit(3))).collect()
    expected = [
        (doc_id, copy_number)
        for doc_id, source, hash_value in hashed_rows
        if source in rates
        for copy_number in range(
            poisson_quantile(rates[source], hash_value % 2**64 / 2**64)
        )
    ]
    assert sorted(mixed_df.select("doc_id", "copy_number").collect()) == expected


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs, monkeypatch):
    monkeypatch.setattr("spokehouse.llm.mixing.MAX_BROADCAST_PROBABILITIES", 0)
    size_col = when(col("source") == "books", 40).when(col("source") == "web", 1)
    size_by_source = dict(
        mix_sources(docs, size=size_col, epochs=10)
        .groupBy("source")
        .agg(F.sum(size_col))
        .collect()
    )
    assert size_by_source == pytest.approx({"web": 150_000, "books": 300_000}, rel=0.04)


def test_order_is_shuffled_and_independent_of_partitioning(docs):
    doc_ids = [row.doc_id for row in mix_sources(docs).collect()]
    assert doc_ids == [row.doc_id for row in mix_sources(docs.repartition(7)).collect()]
    assert doc_ids != [row.doc_id for row in mix_sources(docs, seed=1).collect()]
    assert sum(
        prev < curr for prev, curr in itertools.pairwise(doc_ids)
    ) == pytest.approx(len(doc_ids) / 2, rel=0.05)


def test_handles_edge_cases_long_texts_and_duplicate_rows(frame):
    rows = [(1, None, None, "r", "d")] * 2 + [
        (None, "", "a", "r", "d"),
        (2, "long " * 100_000, "a", None, None),
    ]
    mixed_df = mix_sources(
        frame(rows, f"{DOCS_SCHEMA}, source string, row string, draw string"), epochs=20
    )
    row_counts = Counter(row[:5] for row in mixed_df.collect())
    assert set(row_counts) == set(rows) and row_counts[rows[0]] % 2 == 0


def test_empty_input_and_unmatched_or_negative_weights(frame, docs):
    assert mix_sources(frame([], f"{DOCS_SCHEMA}, source string")).collect() == []
    assert mix_sources(docs, {"absent": 1}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})
