"""Test passage deduplication against a brute-force lookup of every n-gram."""

import random

import pytest

from spokehouse.llm import passages
from spokehouse.llm.passages import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    generate_corpus_with_duplicates,
    generate_random_words,
    words,
)


def brute_force_passage_removal(rows, window):
    def enumerate_ngrams(tokens):
        return enumerate(
            tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(words(text)):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        tokens = words(text)
        removed = {
            i + j
            for i, ngram in enumerate_ngrams(tokens)
            if min_doc_ids[ngram] < doc_id
            for j in range(window)
        }
        yield doc_id, len(tokens), len(removed), sorted(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


def run_passage_removal(docs, window):
    for row in remove_repeated_passages(docs, window).collect():
        removed_positions = [pos for span in row.removed_spans for pos in range(*span)]
        yield row.doc_id, row.n_words, row.n_removed, removed_positions, words(
            row.kept_text
        )


def test_matches_brute_force(frame):
    rows = generate_corpus_with_duplicates(1)
    assert_same_rows(
        run_passage_removal(frame(rows, DOCS_SCHEMA), 13),
        brute_force_passage_removal(rows, 13),
    )


@pytest.mark.parametrize("window", [1, 3, 13])
def test_matches_brute_force_with_small_task_limits(frame, tiny_tasks, window):
    rows = generate_corpus_with_duplicates(window)
    assert_same_rows(
        run_passage_removal(frame(rows, DOCS_SCHEMA).repartition(7), window),
        brute_force_passage_removal(rows, window),
    )


def test_handles_duplicate_ids_with_different_texts(frame):
    rows = [
        (doc_id % 25, text)
        for doc_id, text in generate_corpus_with_duplicates(4, families=2)
    ]
    assert_same_rows(
        run_passage_removal(frame(rows, DOCS_SCHEMA).repartition(3), 13),
        brute_force_passage_removal(rows, 13),
    )


def test_removes_duplicate_passage_at_end_of_long_text(frame):
    rng = random.Random(2)
    original = generate_random_words(rng, 450_000)
    rows = [
        (1, " ".join(original)),
        (2, " ".join(generate_random_words(rng, 70_000) + original[-60:])),
    ]
    counts_df = remove_repeated_passages(frame(rows, DOCS_SCHEMA)).select(
        "doc_id", "n_words", "n_removed"
    )
    assert_same_rows(counts_df, [(1, 450_000, 0), (2, 70_060, 60)])


def test_splits_long_duplicate_into_phrases_of_bounded_length(frame):
    original = generate_random_words(random.Random(3), 20_000)
    texts_df = frame([(1, " ".join(original))], "id long, text string")
    spans_df = frame(
        [(2, 1, 0, len(original) - 12)], "id long, source long, start long, end long"
    )
    lengths = [
        len(words(row.phrase))
        for row in passages._extract_phrases_by_shard(
            texts_df, spans_df, 13, 1
        ).collect()
    ]
    assert (
        max(lengths) < 1000
        and sum(length - 12 for length in lengths) == len(original) - 12
    )


def test_handles_whitespace_null_ids_duplicate_rows_and_column_collisions(frame):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, " x\ty\n\na  b\nc z\n"),
        (3, None),
    ]
    docs = frame(
        [(*row, "s", "n", [1]) for row in rows],
        f"{DOCS_SCHEMA}, shard string, N_WORDS string, `i.d` array<int>",
    )
    result_df = remove_repeated_passages(docs, 3)
    assert result_df.columns == [
        "doc_id",
        "text",
        "shard",
        "i.d",
        "n_words",
        "n_removed",
        "removed_spans",
        "kept_text",
    ]
    expected_texts = ["a b c", "a b c", "a b c", " x\ty\n\nz\n", ""]
    expected = [(*row, "s", text) for row, text in zip(rows, expected_texts)]
    assert_same_rows(result_df.select("doc_id", "text", "shard", "kept_text"), expected)


def test_splits_phrases_across_automata_of_bounded_size(monkeypatch):
    monkeypatch.setattr(passages, "AUTOMATON_CHARACTERS", 30)
    doc_id_by_phrase = {f" phrase {doc_id} ": doc_id for doc_id in range(10)}
    phrase_batches = [
        sorted(automaton.keys())
        for automaton in passages._build_automata(doc_id_by_phrase)
    ]
    assert max(map(len, phrase_batches)) == 3 and sorted(
        sum(phrase_batches, [])
    ) == sorted(doc_id_by_phrase)


def test_empty_table(frame):
    assert remove_repeated_passages(frame([], DOCS_SCHEMA)).collect() == []
