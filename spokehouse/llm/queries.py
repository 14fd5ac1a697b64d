"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url), each as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from spokehouse.llm.columns import split_words
from spokehouse.llm.embeddings import find_embedding_duplicates
from spokehouse.llm.jaccard import jaccard_join
from spokehouse.llm.line_rules import apply_quality_rules
from spokehouse.llm.mixing import mix_sources
from spokehouse.llm.passages import remove_repeated_passages
from spokehouse.llm.pieces import tokenizer_path
from spokehouse.llm.quality import fit_quality, score_quality
from spokehouse.llm.segmentation import encode
from spokehouse.llm.token_counts import count_tokens
from spokehouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from spokehouse.llm.urls import (
    ALLOW,
    BLOCK,
    filter_urls,
    fit_url_model,
    label_by_host_words,
)
from spokehouse.storage.filesystem import join_path, escape_glob

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_BEST = 3
SCORE_THRESHOLD = 0.3
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


@dataclass(frozen=True)
class HoldoutFold:
    """A fold held out for classifier evaluation, selected by the CRC32 of the document id modulo ``folds``."""

    folds: int
    remainder: int

    def holds(self) -> Column:
        """Return a predicate that is true when a row's ``doc_id`` is in the fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.remainder


TOXICITY_FOLD = HoldoutFold(4, 2)
QUALITY_FOLD = HoldoutFold(5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(escape_glob(join_path(data_dir, f"{name}.parquet")))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").where(~TOXICITY_FOLD.holds())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the clause that contributes most to it."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    return scored.select(
        *_prediction_columns(TOXICITY_FOLD), "n_clauses", "worst_clause"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality and the feature that lowers it most."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(
        docs, read_table(spark, sf_dir, "labels").where(~QUALITY_FOLD.holds())
    )
    return score_quality(docs, model).select(
        *_prediction_columns(QUALITY_FOLD), "weakest_feature"
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a checksum of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    checksum = sha2(array_join(split_words(col("kept_text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source by the square root of its document count."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule metrics, filter result, and text with per-source boilerplate removed."""
    results = apply_quality_rules(
        read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_kept_words",
        "kept_text",
    )


def piece_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical encoding, whether it round-trips, and the next-best segmentations."""
    encoded = encode(
        read_table(spark, sf_dir, "documents"), tokenizer_path(PIECE_MODEL), N_BEST
    )
    n_tokens = size("piece_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "round_trip", "piece_ids", "log_probability", "alternatives"
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's connected component and degree in the near-duplicate graph, and whether it is retained."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a URL classifier when no rule matches."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return filter_urls(
        pages, URL_RULES, fit_url_model(label_by_host_words(pages))
    ).drop("url")


def _prediction_columns(holdout_fold: HoldoutFold) -> list[Column | str]:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return [
        "doc_id",
        holdout_fold.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
