"""Find near-duplicate vectors using random-hyperplane LSH, exact cosine similarity and connected components.

Each hash table buckets vectors by the signs of their random projections (Charikar, 2002). A task compares the vectors
in a bucket and counts a pair only in the first table where it collides. It returns a link count and one edge per vector
rather than all pairs. Identical vectors are deduplicated first, and skewed buckets are split into tiles across tasks.

Vectors are shuffled without their bucket ids from other tables, which on large inputs would exceed the vector's size.
Tasks recompute those ids for the vectors they link. Hashing multiplies integer values with no rounding error, so all
tasks compute the same ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    lpad,
    posexplode_outer,
    size,
    unhex,
    when,
    xxhash64,
)

from spokehouse.functions.names import quoted
from spokehouse.llm.batches import with_kernel_columns
from spokehouse.llm.columns import cast_id
from spokehouse.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    replicate_to_tiles,
    with_components,
)
from spokehouse.operators.joins import broadcast_if_small, lookup, union_all
from spokehouse.storage.scratch import Scratch, eager_shuffle_cleanup, stage

BUCKET_VECTORS = 256
BLOCK_VECTORS = 1024
# Each hash table shuffles all vectors, so this bounds how many copies of them are on disk at once.
TABLES_PER_PASS = 3

# Scale factor for quantising vectors and hyperplane normals to integers. Used only for hashing.
_QUANTISATION_STEPS = 2**16
_BUCKET_KEYS = ["length", "table", "bucket"]
_ALL_TABLES = slice(0, None)


@dataclass(frozen=True)
class HyperplaneLSH:
    """Locality-sensitive hashing with ``tables`` hash functions of ``bits`` random hyperplanes each."""

    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> HyperplaneLSH:
        """Choose enough bits to keep buckets small and enough tables to reach ``recall`` at ``min_cosine``."""
        bits = math.ceil(math.log2(max(num_vectors / BUCKET_VECTORS, 2)))
        miss_probability = 1 - (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            bits,
            (
                math.ceil(math.log(1 - recall, miss_probability))
                if miss_probability
                else 1
            ),
            seed,
        )

    def buckets(self, matrix: np.ndarray, tables: slice = _ALL_TABLES) -> np.ndarray:
        """Return each row's bucket id in each of ``tables``. A row's largest component must be on the order of 1."""
        normals = _hyperplane_normals(self, matrix.shape[1])[tables]
        sign_bits = (
            np.rint(matrix * _QUANTISATION_STEPS)
            @ normals.reshape(-1, matrix.shape[1]).T
            >= 0
        )
        return sign_bits.reshape(len(matrix), len(normals), self.bits) @ (
            1 << np.arange(self.bits)
        )

    def __call__(self, vectors: pa.Array, tables: slice = _ALL_TABLES) -> dict:
        lengths = pc.list_value_length(vectors).to_numpy()
        num_tables = len(range(self.tables)[tables])
        buckets = np.empty((len(vectors), num_tables), np.int64)
        for length in np.unique(lengths):
            buckets[lengths == length] = self.buckets(
                _to_scaled_matrix(vectors.filter(lengths == length)), tables
            )
        return {
            "buckets": pa.FixedSizeListArray.from_arrays(
                buckets.ravel(), num_tables
            ).cast(pa.list_(pa.int64()))
        }


def find_embedding_duplicates(
    vectors_df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    *,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find near-duplicate embeddings, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked only if their double-precision cosine similarity is at least ``min_cosine``. A pair at the
    threshold is found with probability ``recall`` regardless of input size, and more similar pairs with higher
    probability. ``n_links`` counts the other rows linked directly, ``component_id`` is the minimum id in the connected
    component, and ``kept`` is true for the rows with that id.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked; neither are
    vectors of different lengths. A row with a null id has no links and a null component, and is kept. Duplicate rows
    link to each other, and rows with the same id share a component. Other columns are ignored, whatever their names.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "the cosine must be above 0 and at most 1, and the recall between 0 and 1"
        )
    df = vectors_df.select(
        cast_id(id_column).alias("id"), col(quoted(vector_column)).alias("vector")
    )
    df = df.withColumn(
        "digest",
        when(isnotnull("id") & _is_finite_nonzero(col("vector")), _digest("vector")),
    )
    digests_df = stage(df.select("id", "digest"))
    hashing = HyperplaneLSH.sized_for(
        digests_df.agg(count_distinct("digest")).first()[0], min_cosine, recall, seed
    )
    unique_df = df.where(isnotnull("digest")).groupBy("digest")
    unique_df = unique_df.agg(
        F.min("id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, hashing, min_cosine)

    with Scratch(vectors_df.sparkSession) as scratch, eager_shuffle_cleanup(
        vectors_df.sparkSession
    ):
        unique_df = scratch.stage(unique_df.withColumn("length", size("vector")))
        num_blocks = ceil(count("*") / BLOCK_VECTORS).alias("blocks")
        skewed_df = (
            _members(unique_df, hashing, _ALL_TABLES)
            .groupBy(_BUCKET_KEYS)
            .agg(num_blocks)
            .where("blocks > 1")
        )
        skewed_df = broadcast_if_small(scratch.stage(skewed_df.hint("rebalance")))
        pass_dfs = []
        for first_table in range(0, hashing.tables, TABLES_PER_PASS):
            members_df = _members(
                unique_df, hashing, slice(first_table, first_table + TABLES_PER_PASS)
            )
            tiles = replicate_to_tiles(
                lookup(members_df, skewed_df, _BUCKET_KEYS)
            ).groupBy(*_BUCKET_KEYS, "tile")
            pass_dfs.append(
                scratch.stage(tiles.applyInArrow(compare, LINK_COUNTS_SCHEMA))
            )
        counts_df = stage(
            union_all(pass_dfs)
            .groupBy("digest", "node", "neighbour")
            .agg(F.sum("n_links").alias("n_links"))
        )
    is_canonical = col("id").eqNullSafe(col("component_id")).alias("kept")
    return with_components(digests_df, counts_df).select(
        col("id").alias(id_column), "n_links", "component_id", is_canonical
    )


def _members(vectors_df: DataFrame, hashing: HyperplaneLSH, tables: slice) -> DataFrame:
    """Return one row per vector and hash table in ``tables``, adding ``table`` and ``bucket`` columns."""
    hashed_df = with_kernel_columns(
        vectors_df,
        col("vector"),
        partial(hashing, tables=tables),
        "buckets array<long>",
    )
    # A non-outer explode would make Spark filter out empty arrays first, evaluating the kernel twice.
    members_df = hashed_df.select(
        *vectors_df.columns, posexplode_outer("buckets").alias("table", "bucket")
    )
    return members_df.withColumn("table", col("table") + tables.start)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _digest(vector_column: str) -> Column:
    """Return a 128-bit hash of the vector, used as its deduplication key."""
    hashes = (
        lpad(F.hex(xxhash64(lit(salt), vector_column)), 16, "0") for salt in range(2)
    )
    return unhex(concat(*hashes))


@lru_cache(maxsize=4)
def _hyperplane_normals(hashing: HyperplaneLSH, length: int) -> np.ndarray:
    """Return quantised hyperplane normals with shape (tables, bits, length)."""
    rng = np.random.default_rng([hashing.seed, length])
    return np.rint(
        rng.standard_normal((hashing.tables, hashing.bits, length))
        * _QUANTISATION_STEPS
    )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squares do not overflow or underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _compare_tile(
    tile: pa.Table, hashing: HyperplaneLSH, min_cosine: float
) -> pa.Table:
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    indices = np.arange(len(tile))
    sq_norms = np.square(matrix).sum(axis=1)
    is_single_block = tile["side"].null_count > 0
    is_left = pc.equal(tile["side"], tile["side"][0]).fill_null(True).to_numpy()
    left, right = (
        (indices, indices) if is_single_block else (indices[is_left], indices[~is_left])
    )
    is_linked = (
        matrix[left]
        @ matrix[right].T
        / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
        >= min_cosine
    )
    left_matches, right_matches = np.nonzero(
        np.triu(is_linked, 1) if is_single_block else is_linked
    )
    left = left[left_matches]
    right = right[right_matches]
    table_index = tile["table"][0].as_py()
    has_link = np.zeros(len(tile), bool)
    has_link[left] = has_link[right] = True
    buckets = np.zeros((table_index, len(tile)), np.int64)
    buckets[:, has_link] = hashing.buckets(matrix[has_link], slice(0, table_index)).T
    for prior_buckets in buckets:
        is_new_pair = prior_buckets[left] != prior_buckets[right]
        left = left[is_new_pair]
        right = right[is_new_pair]
    link_counter = LinkCounter(tile)
    link_counter.add(left, right)
    return link_counter.rows()
