"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Unrelated documents all have a Jaccard distance close to 1, so pivots sampled from the whole corpus cannot partition
them: every document would fall in every window. The join in :mod:`spokehouse.llm.voronoi` therefore starts from regions
whose members overlap with their pivot. Two properties guarantee that no link is missed:

- Overlap filter: a document with a match shares at least the threshold fraction of its shingles with other documents.
- Prefix filter: with shingles ordered by ascending frequency, the prefixes of two matching documents share a shingle
  (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Both documents are assigned
  to the region of the first set that contains that shingle.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from spokehouse.functions.names import quoted
from spokehouse.llm.batches import with_kernel_columns
from spokehouse.llm.columns import cast_id, to_valid_text, pack_row
from spokehouse.llm.links import with_components
from spokehouse.llm.postings import MatchingSteps, Postings
from spokehouse.llm.voronoi import join_regions
from spokehouse.llm.words import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    run_starts,
)
from spokehouse.operators.joins import broadcast_if_small, lookup
from spokehouse.storage.scratch import Scratch, eager_shuffle_cleanup, stage


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link near-duplicate documents and return each row's id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter document is a single shingle. Shingles are compared by 64-bit fingerprint. Two rows are linked
    if their Jaccard similarity is at least ``similarity``. ``n_links`` counts the other rows that a row links to,
    including exact duplicates, and ``component_id`` is the minimum id in its connected component.

    Null or blank texts have no shingles and no links. Texts are never truncated. A row with a null id has no links and
    a null component. Repeated rows count as exact duplicates, and rows with the same id share a component. Other
    columns are ignored, regardless of their names.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle has at least one word, and a similarity is above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = docs.select(
        cast_id(id_column).alias("id"), to_valid_text(text_column).alias("text")
    )
    summarise = partial(_summarise_shingles, shingle_words=shingle_words)
    summaries = with_kernel_columns(
        texts, col("text"), summarise, "size long, digest binary"
    )
    summaries = stage(
        summaries.select(
            "id", "size", when(isnotnull("id"), col("digest")).alias("digest")
        )
    )
    with Scratch(docs.sparkSession) as scratch, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        texts = texts.where(isnotnull("id"))
        candidate_ids = scratch.stage(
            _find_candidate_ids(texts, summaries, shingle_words, threshold).hint(
                "rebalance"
            )
        )
        sets = scratch.stage(
            _deduplicate_shingle_sets(
                texts.join(broadcast_if_small(candidate_ids), "id", "left_semi"),
                shingle_words,
            )
        )
        members = scratch.stage(_assign_initial_regions(sets, threshold))
        link_counts = stage(join_regions(members, threshold, scratch))
    linked = with_components(summaries, link_counts)
    return linked.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate with :func:`jaccard_join`, keeping unlinked rows and the row with the minimum id in each component.

    Ties on id are broken by the minimum text. All columns are returned unchanged.
    """
    joined = jaccard_join(
        docs, shingle_words, similarity, id_column=id_column, text_column=text_column
    )
    linked = stage(
        joined.where("n_links > 0").select(
            cast_id(id_column).alias("id"), "component_id"
        )
    )
    canonical_ids = broadcast_if_small(
        linked.where("id = component_id").select("component_id")
    )
    linked_ids = broadcast_if_small(linked.select("id"))
    doc_id = docs[quoted(id_column)]
    unlinked_docs = docs.join(linked_ids, doc_id == linked_ids["id"], "left_anti")
    canonical_docs = docs.join(
        canonical_ids, doc_id == canonical_ids["component_id"], "left_semi"
    )
    min_text_row = min_by(pack_row(docs), to_valid_text(text_column)).alias("row")
    return unlinked_docs.union(
        canonical_docs.groupBy(cast_id(id_column).alias("id"))
        .agg(min_text_row)
        .select("row.*")
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingles, and the offsets of the texts in that array."""
    shingles, counts = TokenizedTexts.split(pc.ascii_lower(texts)).windows(
        shingle_words, keep_short=True
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    is_first = run_starts(shingles, row_indices)
    return shingles[is_first], lengths_to_offsets(
        np.bincount(row_indices[is_first], minlength=len(counts))
    )


def _summarise_shingles(texts: pa.Array, shingle_words: int) -> dict:
    shingles, offsets = _build_shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
        for start, end in pairwise(offsets)
    ]
    return {
        "size": np.diff(offsets),
        "digest": digests,
        "items": to_list_array(shingles, offsets),
    }


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with any match: ``ceil(size * threshold)``."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _find_candidate_ids(
    texts: DataFrame, summaries: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    emit = partial(_emit_shingle_postings, shingle_words=shingle_words)
    n_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    shared_counts = MatchingSteps(
        emit, _count_shared_shingles, _sum_shared_counts, "id long, shared long"
    ).run(texts, n_shingles)
    combined = shared_counts.unionByName(
        summaries.where(isnotnull("digest")).select("id", "size"),
        allowMissingColumns=True,
    )
    totals = combined.groupBy("id").agg(
        F.sum("shared").alias("shared"), F.min("size").alias("size")
    )
    return totals.where(col("shared") >= _min_overlap(threshold)).select("id")


def _emit_shingle_postings(
    ids: np.ndarray, texts: pa.Array, shingle_words: int
) -> Postings:
    shingles, offsets = _build_shingle_sets(texts, shingle_words)
    return Postings(shingles, np.repeat(ids, np.diff(offsets)), np.zeros_like(shingles))


def _count_shared_shingles(postings: Postings) -> tuple[Postings, Postings]:
    """Count newly found shared shingles per document. Keep one posting per shingle, flagged as already counted."""
    indices, first_indices = postings.recurring()
    doc_ids, counts = np.unique(
        postings.holder[indices[postings.note[indices] == 0]], return_counts=True
    )
    postings.note[first_indices] = 1
    return postings.without(indices[indices != first_indices]), Postings(
        doc_ids, np.zeros_like(doc_ids), counts
    )


def _sum_shared_counts(findings: Postings) -> dict:
    ids, group_indices = np.unique(findings.key, return_inverse=True)
    return {
        "id": ids,
        "shared": np.bincount(group_indices, findings.note).astype(np.int64),
    }


def _deduplicate_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct set. ``number`` is nondeterministic, so materialise the result before using it."""
    summarise = partial(_summarise_shingles, shingle_words=shingle_words)
    sets = with_kernel_columns(
        texts, col("text"), summarise, "digest binary, items array<long>"
    ).groupBy("digest")
    sets = sets.agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("items").alias("items"),
    )
    sets = sets.withColumn("size", size("items").cast("long")).where("size > 0")
    return sets.withColumn("number", monotonically_increasing_id())


def _assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the regions of its prefix (least frequent) shingles.

    A shingle's region is the ``number`` of the first set containing it. ``marks`` lists a set's lower-numbered regions.
    """
    shingles = sets.select("number", explode("items").alias("shingle"))
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("number").alias("region")
    )
    shared_shingles = lookup(
        shingles, frequencies.where("holders > 1"), "shingle", "inner"
    )
    shingle_counts = shared_shingles.groupBy("number", "holders", "region").count()
    suffix_window = Window.partitionBy("number").orderBy(
        desc("holders"), desc("region")
    )
    suffix = struct(
        "region", F.sum("count").over(suffix_window).alias("remaining")
    ).alias("reach")
    suffixes = (
        shingle_counts.select("number", suffix)
        .groupBy("number")
        .agg(collect_list("reach").alias("reaches"))
    )
    prefix = F.filter(
        "reaches", lambda entry: entry["remaining"] >= _min_overlap(threshold)
    )
    assigned = sets.join(suffixes, "number").withColumn(
        "regions", sort_array(array_distinct(prefix["region"]))
    )
    assigned = assigned.select("*", posexplode("regions").alias("rank", "region"))
    earlier_regions = F.slice("regions", 1, col("rank")).alias("marks")
    return assigned.select(
        "region", "digest", "node", "copies", "items", "size", earlier_regions
    )
