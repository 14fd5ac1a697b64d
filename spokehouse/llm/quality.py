"""Score document quality with an additive model over language-independent surface features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.llm.additive_model import AdditiveModel
from spokehouse.llm.batches import with_kernel_columns
from spokehouse.llm.columns import to_valid_text
from spokehouse.llm.training import sample_labelled_texts
from spokehouse.llm.words import (
    TokenizedTexts,
    to_byte_buffer,
    extend_fingerprints,
    run_starts,
)

# Each of these features is the fraction of a text's bytes that belong to the character class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
}
FEATURES = (
    *CHARACTER_CLASSES,
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "doubled_words",
    "repeated_trigrams",
    "log_line_words",
    "repeated_lines",
)
SHORT_WORD_LETTERS = 3


@dataclass(frozen=True)
class QualityModel:
    """An additive model over ``FEATURES``."""

    additive: AdditiveModel

    def __call__(self, texts: pa.Array) -> dict:
        features = _to_feature_matrix(text_features(texts))
        term_names = pa.array(
            [
                " & ".join(FEATURES[feature] for feature in term)
                for term in self.additive.tables
            ]
        )
        weakest_terms = term_names.take(
            self.additive.contributions(features).argmin(axis=1)
        )
        return {
            "score": self.additive.probabilities(features),
            "weakest_feature": weakest_terms,
        }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model on the features of at most ``max_rows`` labelled documents.

    Null ids and labels are skipped. Without any usable label, the model scores every text 0.5.
    """
    sample = sample_labelled_texts(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    features_df = with_kernel_columns(
        sample, col("text"), text_features, ",".join(f"{n} double" for n in FEATURES)
    )
    table = features_df.drop("text").toArrow().sort_by("id")
    return QualityModel(
        AdditiveModel.fit(_to_feature_matrix(table), table["label"].to_numpy())
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``weakest_feature``, the term that lowers it most.

    Null and empty texts are scored with all features set to 0. Texts are never truncated. All rows, including
    duplicates, and all other columns are preserved; existing columns with the output names are replaced.
    """
    return with_kernel_columns(
        docs, to_valid_text(text_column), model, "score double, weakest_feature string"
    )


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for each text. All features other than lengths and logarithms are ratios."""
    words = TokenizedTexts.split(texts)
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    trigrams, n_trigrams = words.windows(3)
    n_distinct_words, top_word_counts = _count_distinct_and_most_common(
        words.codes, words.counts
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(words.rows, values, len(texts)), words.counts)

    return {
        **_compute_character_ratios(texts),
        "log_words": np.log1p(words.counts),
        "word_length": average_over_words(word_lengths),
        "short_words": average_over_words(word_lengths <= SHORT_WORD_LETTERS),
        "distinct_words": _safe_ratio(n_distinct_words, words.counts),
        "top_word": _safe_ratio(top_word_counts, words.counts),
        "doubled_words": average_over_words(~run_starts(words.codes, words.rows)),
        "repeated_trigrams": _safe_ratio(
            n_trigrams - _count_distinct_and_most_common(trigrams, n_trigrams)[0],
            n_trigrams,
        ),
        "log_line_words": np.log1p(_safe_ratio(words.counts, lines.counts)),
        "repeated_lines": _safe_ratio(
            lines.counts
            - _count_distinct_and_most_common(lines.codes, lines.counts)[0],
            lines.counts,
        ),
    }


def _to_feature_matrix(columns: pa.Table | dict) -> np.ndarray:
    return np.column_stack([np.asarray(columns[name]) for name in FEATURES])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _compute_character_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = to_byte_buffer(texts)
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), start=1):
        class_by_byte[list(characters.encode())] = class_id
    class_ids = class_by_byte.take(content)
    return {
        name: _safe_ratio(
            np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets)),
            np.diff(offsets),
        )
        for class_id, name in enumerate(CHARACTER_CLASSES, start=1)
    }


def _count_distinct_and_most_common(
    items: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and highest item frequency. Text ``i`` has ``counts[i]`` items."""
    row_bits = np.uint64(max(len(counts).bit_length(), 1))
    rows = np.repeat(np.arange(len(counts)), counts)
    hashes = extend_fingerprints(items.astype(np.uint64), np.uint64(0)) >> row_bits
    starts = np.flatnonzero(
        run_starts(np.sort(rows.astype(np.uint64) << np.uint64(64) - row_bits | hashes))
    )
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, rows[starts], np.diff(starts, append=len(items)))
    return np.bincount(rows[starts], minlength=len(counts)), max_frequencies
