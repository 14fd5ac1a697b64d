"""Test the corpus queries and pipeline on the sample datasets."""

import hashlib
import random
import re
import shutil
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece

import corpus_pipeline
from spokehouse.llm import queries
from spokehouse.llm.segmentation import decode
from spokehouse.sql_specs import sql_spec
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import test_jaccard, test_passages
from tests.llm.corpora import generate_corpus_with_duplicates, generate_random_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASSIFIERS = [
    (queries.toxicity_scores, "toxic", 4, 2),
    (queries.quality_scores, "quality", 5, 0),
]


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=[*columns])
            .to_pydict()
            .values()
        )
    )


def is_held_out(doc_id, num_folds, holdout_fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold


@pytest.fixture
def odd_corpus_dir(frame, tmp_path):
    """Write a corpus with duplicate texts and rows, excerpts, edge cases, and null IDs and sources."""
    rows = generate_corpus_with_duplicates(5)
    rows += [*rows[:9], *((None, text) for _, text in rows[5:20])]
    docs = frame(
        [(*row, "en", ["web", None][len(row[1] or "") % 2], None) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("data_dir", ["sample_dir", "odd_corpus_dir"], indirect=True)
@pytest.mark.parametrize(
    "query",
    [queries.jaccard_components, queries.substring_dedup, queries.quality_rules],
)
def test_query_matches_sql_spec(spark, query, data_dir):
    assert_matches_sql(query(spark, data_dir), sql_spec(query.__name__), data_dir)


@pytest.mark.parametrize(("query", "label", "folds", "remainder"), CLASSIFIERS)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_dir, query, label, folds, remainder
):
    labels = dict(table(large_dir, "labels", "doc_id", label))
    scored_rows = query(spark, large_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id, folds, remainder) for row in scored_rows
    )
    for target in (0, 1):
        correct = [
            row.predicted == target
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == target
        ]
        assert sum(correct) >= 0.95 * len(correct) > 0


@pytest.mark.parametrize(("query", "label", "folds", "remainder"), CLASSIFIERS)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, tmp_path, query, label, folds, remainder
):
    shutil.copy(Path(sample_dir, "documents.parquet"), tmp_path)
    labels = table(sample_dir, "labels", "doc_id", label)
    flipped = [
        {"doc_id": doc_id, label: value ^ is_held_out(doc_id, folds, remainder)}
        for doc_id, value in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample_dir))


def test_jaccard_components(spark, sample_dir):
    expected = test_jaccard.brute_force_clusters(
        table(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.jaccard_components(spark, sample_dir), expected)


def test_substring_dedup(spark, sample_dir):
    reference = test_passages.brute_force_passage_removal(
        table(sample_dir, "documents", "doc_id", "text"), 13
    )
    expected = [
        (*counts, hashlib.sha256(" ".join(tokens).encode()).hexdigest())
        for *counts, _, tokens in reference
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, model_path):
    ids, texts = zip(*table(sample_dir, "documents", "doc_id", "text"))
    counts = map(
        len,
        sentencepiece.SentencePieceProcessor(model_file=model_path).encode([*texts]),
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in zip(ids, texts, counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_best_segmentation_matches_sentencepiece(spark, sample_dir, model_path):
    ids, texts = zip(*table(sample_dir, "documents", "doc_id", "text"))
    expected = zip(
        ids,
        sentencepiece.SentencePieceProcessor(model_file=model_path).encode([*texts]),
    )
    assert_same_rows(
        queries.piece_segmentations(spark, sample_dir).select("doc_id", "piece_ids"),
        expected,
    )


def test_last_alternative_segmentation_decodes_to_original_text(
    spark, sample_dir, model_path
):
    alternative_df = queries.piece_segmentations(spark, sample_dir).selectExpr(
        "doc_id", "alternatives[1].piece_ids AS piece_ids"
    )
    decoded_df = decode(alternative_df, model_path).select("doc_id", "decoded_text")
    assert_same_rows(decoded_df, table(sample_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "query", [queries.source_mixture, queries.quality_rules, queries.url_verdicts]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, capsys, query):
    result_df = query(spark, sample_dir)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert not result_df.isEmpty()


def test_each_stage_changes_only_targeted_rows(spark, frame, sample_dir):
    rng = random.Random(1)
    text_a, text_b, text_c = (
        " ".join(generate_random_words(rng, 120)) for _ in range(3)
    )
    # The insult is synthetic test data.
    texts = [
        text_a,
        f"{text_a} more",
        f"{text_b}\n{text_a}",
        f"{text_c}. You stupid idiot.",
        None,
        "",
        text_b,
    ]
    rows = [
        (doc_id, text, None, "web", len(text or ""), "s", "r")
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, "word " * 200_000, "en", None, None, "s", "r")]
    docs = frame(rows, f"{DOCUMENTS_SCHEMA}, score string, row string")
    stage_outputs = {}
    for stage_name, apply_stage in corpus_pipeline.STAGES[:-1]:
        result_df = apply_stage(spark, docs, sample_dir)
        assert result_df.dtypes == docs.dtypes
        stage_outputs[stage_name], docs = result_df.collect(), spark.createDataFrame(
            result_df.toArrow()
        )
    assert_same_rows(stage_outputs["toxicity"], rows[:3] + rows[4:])
    assert_same_rows(stage_outputs["near_duplicates"], [rows[2], *rows[4:]])
    deduplicated_row = (2, f"{text_b}\n", None, "web", len(text_b) + 1, "s", "r")
    assert_same_rows(
        stage_outputs["substring_dedup"], [deduplicated_row, *rows[4:6], *rows[7:]]
    )
    assert set(stage_outputs["source_mixing"]) <= set(stage_outputs["substring_dedup"])
    encoded_df = corpus_pipeline.tokenize(
        spark, frame(rows, f"{DOCUMENTS_SCHEMA}, score string, row string"), sample_dir
    )
    assert encoded_df.where("round_trip").count() == len(rows)


def test_substring_dedup_stage_removes_short_and_edited_duplicates(
    spark, frame, sample_dir
):
    original = [f"w{i}" for i in range(120)]
    edited = [f"edit{i}" if i % 40 == 39 else word for i, word in enumerate(original)]
    excerpts = [[*original[:length], "end"] for length in (12, 13, 49)]
    texts = [" ".join(words) for words in (original, *excerpts, edited)]
    docs = frame(
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    expected_texts = [*texts[:2], "end", "end", "edit39 edit79 edit119"]
    expected = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in enumerate(expected_texts)
    ]
    assert_same_rows(
        corpus_pipeline.cut_repeated_passages(spark, docs, sample_dir), expected
    )


@pytest.mark.parametrize("apply", [apply for _, apply in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, frame, sample_dir, apply):
    assert apply(spark, frame([], DOCUMENTS_SCHEMA), sample_dir).collect() == []


def test_pipeline_output_has_no_near_duplicates(spark, sample_dir, model_path):
    encoded_df = corpus_pipeline.run(spark, sample_dir)
    decoded_rows = (
        decode(encoded_df, model_path)
        .select("doc_id", "decoded_text")
        .distinct()
        .collect()
    )
    assert len(decoded_rows) > 300 and encoded_df.where("NOT round_trip").isEmpty()
    assert not any(
        degree for *_, degree in test_jaccard.brute_force_clusters(decoded_rows)
    )
