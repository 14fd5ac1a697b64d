"""Bounded, deterministic samples of labelled rows for training the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from spokehouse.functions.names import quoted
from spokehouse.llm.columns import cast_id, to_valid_text
from spokehouse.operators.joins import MAX_BROADCAST_IDS


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``id``, ``text`` and a boolean ``label`` for up to ``max_rows`` documents, sampled by id hash.

    Rows with a null id or label are skipped. Duplicate ids resolve to the maximum label and the lexicographically
    smallest text.
    """
    if not 0 < max_rows <= MAX_BROADCAST_IDS:
        raise ValueError(
            f"a training sample has between 1 and {MAX_BROADCAST_IDS} rows"
        )
    typed_labels = labels.select(
        cast_id(id_column).alias("id"),
        col(quoted(label_column)).cast("boolean").alias("label"),
    )
    ordered_labels = (
        typed_labels.dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
    )
    texts = docs.select(
        cast_id(id_column).alias("id"), to_valid_text(text_column).alias("text")
    )
    sample = texts.join(broadcast(ordered_labels.limit(max_rows)), "id")
    return sample.groupBy("id", "label").agg(F.min("text").alias("text"))


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
