"""Mix sources to target weights by repeating each document a Poisson-distributed number of times.

A source's sampling rate is its target size divided by its actual size. Each document's hash is mapped to a copy count
through the inverse Poisson CDF for that rate. This needs no ranking within a source, so skewed sources are not a
bottleneck, and retried tasks draw the same counts.

Only built-in column functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from spokehouse.functions.names import quoted
from spokehouse.llm.columns import unpack_row, cast_id, pack_row
from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import stage

# Fewer than 1 in 10^18 draws fall further than TAIL_DEVIATIONS * (standard deviation + 1) from the mean.
TAIL_DEVIATIONS = 10
# Broadcast the CDF tables if they hold at most this many probabilities (16 MB).
MAX_BROADCAST_PROBABILITIES = 2_000_000
# A document with more copies than this is split across tasks, in chunks of at most this many copies.
COPIES_PER_TASK = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Resample documents so that each source has its target share in expectation, and return them in random order.

    ``weights`` gives the relative shares. Unlisted sources are dropped, and the weight of a source with no documents
    is redistributed to the others. Without ``weights``, a source's weight is its size to the power of ``exponent``,
    which upsamples small sources. A source's size is the sum of ``size``, such as a token count, and defaults to its
    document count. The expected output size is ``epochs`` times the input size.

    Adds or replaces ``copy_number`` (zero-based) and the sort key ``shuffle_key``. The result depends on ``seed`` but
    not on the partitioning. Null is treated as its own source, and a null or negative size counts as 0; sources of
    size 0 are dropped. Sampling is keyed on the id, or on the text if the id is null, so duplicate rows get the same
    copy count. Texts of any length pass through unchanged. Empty input produces empty output.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    source = struct(col(quoted(source_column)).cast("string").alias("name")).alias(
        "source"
    )
    doc_sizes = docs.select(
        source, greatest(lit(1) if size is None else size, lit(0)).alias("size")
    )
    sources = stage(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size")).where("size > 0")
    )
    cdfs = stage(
        _build_poisson_cdfs(_compute_sampling_rates(sources, weights, exponent, epochs))
    )
    n_entries, max_copies = cdfs.agg(
        F.sum(F.size("cumulative")), F.max(F.size("cumulative") + col("least"))
    ).first()
    if (n_entries or 0) <= MAX_BROADCAST_PROBABILITIES:
        cdfs = broadcast(cdfs)

    doc_key = coalesce(cast_id(id_column), xxhash64(quoted(text_column)))
    sample_hash = xxhash64(doc_key, lit(seed)).alias("draw")
    joined = lookup(docs.select(pack_row(docs), source, sample_hash), cdfs, "source")
    uniform = shiftrightunsigned("draw", 11) / 2.0**53
    copies = col("least") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    sampled = _replicate_rows(
        joined.select("row", "draw", copies.alias("copies")).where("copies > 0"),
        max_copies or 0,
    )
    shuffle_key = xxhash64("draw", "copy_number").alias("shuffle_key")
    return unpack_row(sampled.select("row", "copy_number", shuffle_key)).orderBy(
        "shuffle_key"
    )


def _compute_sampling_rates(
    sources: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    """Return the expected number of copies per document for each source."""
    if weights is None:
        weight = F.pow("size", lit(exponent))
    else:
        names = array(
            *(struct(lit(name).cast("string").alias("name")) for name in weights)
        )
        weight_map = map_from_arrays(
            names.cast("array<struct<name: string>>"),
            lit([*map(float, weights.values())]),
        )
        weight = try_element_at(weight_map, col("source")).cast("double")
    weighted = sources.withColumn("weight", weight)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * float(total_size) / total_weight if total_weight else 0.0
    return weighted.select(
        "source", (scale * col("weight") / col("size")).alias("rate")
    ).where("rate > 0")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (``cumulative``), starting at the count ``least``.

    Uses the recurrence ``P(count) = P(count - 1) * rate / count``. Starting at the lower tail cutoff rather than at 0
    keeps the running product within the range of doubles at any rate.
    """
    margin = TAIL_DEVIATIONS * (sqrt("rate") + 1)
    counts = sequence(
        greatest(floor(col("rate") - margin), lit(0)), ceil(col("rate") + margin)
    )
    running_window = Window.partitionBy("source").orderBy("count")
    source_window = Window.partitionBy("source")
    terms = rates.withColumn("count", explode(counts))
    log_ratio = when(col("count") > 0, log(col("rate") / col("count"))).otherwise(0.0)
    terms = terms.withColumn("mass", exp(F.sum(log_ratio).over(running_window)))
    terms = terms.withColumn(
        "cumulative",
        F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
    )
    cdf = sort_array(collect_list("cumulative")).alias("cumulative")
    return terms.groupBy("source").agg(F.min("count").alias("least"), cdf)


def _replicate_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Explode each row into ``copies`` rows, numbered by ``copy_number``."""
    chunks = df.withColumn(
        "first", explode(sequence(lit(0), col("copies") - 1, lit(COPIES_PER_TASK)))
    )
    if max_copies > COPIES_PER_TASK:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, "draw", "first")
    last_copy = least(col("first") + COPIES_PER_TASK, col("copies")) - 1
    return chunks.withColumn("copy_number", explode(sequence("first", last_copy)))
