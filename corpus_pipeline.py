"""Build a shuffled, tokenized training set from raw documents.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet under ``spark.checkpoint.dir`` and
read back, so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input
columns, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from spokehouse.llm.columns import pack_row
from spokehouse.llm.jaccard import drop_near_duplicates
from spokehouse.llm.mixing import mix_sources
from spokehouse.llm.passages import remove_repeated_passages
from spokehouse.llm.pieces import tokenizer_path
from spokehouse.llm.queries import (
    N_BEST,
    PIECE_MODEL,
    SCORE_THRESHOLD,
    read_table,
    train_toxicity_model,
)
from spokehouse.llm.segmentation import encode
from spokehouse.llm.toxicity import score_toxicity
from spokehouse.storage.scratch import Scratch, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts score as clean."""
    scored = score_toxicity(
        docs.select(pack_row(docs), "text"), train_toxicity_model(spark, sf_dir)
    )
    return scored.where(col("score") < SCORE_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with no words or no id are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, dropping any document that is fully duplicated.

    ``n_chars`` is updated to match the new text. Documents with nothing removed are unchanged, even if null or empty.
    """
    other_columns = pack_row(docs).withField("text", lit("")).alias("row")
    deduped = remove_repeated_passages(docs.select("doc_id", "text", other_columns))
    changed = col("n_removed") > 0
    row = col("row").withField(
        "text", when(changed, col("kept_text")).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(changed, length("kept_text")).otherwise(col("row.n_chars"))
        )
    return (
        deduped.where(~changed | (col("n_removed") < col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources (including null). Repeated rows keep their ``doc_id``."""
    return mix_sources(docs.select(pack_row(docs), "doc_id", "source", "text")).select(
        "row.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, with n-best segmentations. Null and empty texts yield no token ids."""
    encoded = encode(
        docs.select("doc_id", "source", "text"), tokenizer_path(PIECE_MODEL), N_BEST
    )
    return encoded.drop("text").withColumn("n_tokens", size("piece_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's output files are kept."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = STAGES
    with Scratch(spark) as scratch:
        for _, transform in intermediate_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))
