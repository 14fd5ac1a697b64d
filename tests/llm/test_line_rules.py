"""Test the quality rules against a pure-Python reference implementation."""

from collections import Counter

import pytest

from spokehouse.llm.line_rules import LineRules, apply_quality_rules
from spokehouse.llm.queries import quality_rules
from spokehouse.sql_specs import sql_spec
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import DOCS_SCHEMA, generate_corpus_with_duplicates, words

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def counts(text, n=8):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(n)
        }
    )
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def make_unique_line(prefix, num_words):
    """Build a line that is unique to `prefix`, even when digits are ignored."""
    return " ".join(f"{prefix}{'x' * i}" for i in range(num_words))


def test_document_metrics_match_reference(frame):
    long_text = " ".join(f"w{i % 70_000}" for i in range(90_000))
    rows = [
        *generate_corpus_with_duplicates(1),
        (-600, "<a> #1 $$ 5% & | *\n \n \n*\n*"),
        (-601, "a " * 9),
        (-602, long_text),
    ]
    result_df = apply_quality_rules(
        frame([(*row, "host") for row in rows], DOCS_WITH_SOURCE_SCHEMA)
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        result_df.select("doc_id", *columns),
        [(doc_id, *counts(text or "")) for doc_id, text in rows],
    )


@pytest.mark.parametrize("size", [1, 3, 8, 13])
def test_ngram_hash_collisions_are_resolved_by_comparing_text(frame, monkeypatch, size):
    # Keep only two bits of each hash so nearly all n-grams collide.
    monkeypatch.setattr("spokehouse.llm.line_rules._POSITION_BITS", 62)
    rows = generate_corpus_with_duplicates(size)
    result_df = apply_quality_rules(
        frame([(*row, "host") for row in rows], DOCS_WITH_SOURCE_SCHEMA),
        LineRules(repeat_window=size),
    )
    expected = [(doc_id, *counts(text or "", size)[-2:]) for doc_id, text in rows]
    assert_same_rows(
        result_df.select("doc_id", "n_repeat_words", "base_failed"), expected
    )


def test_removes_boilerplate_per_source_and_rejects_documents_left_too_short(frame):
    footer = "Copyright {} by the shop, with all rights reserved"
    rows = [
        (1, f"{make_unique_line('a', 30)}\n\n{footer.format(2021)}", None),
        (
            2,
            f"{footer.format(1999).upper()}!\n{make_unique_line('b', 30)}\n\n{footer.format(7)}",
            None,
        ),
        (3, f"{make_unique_line('c', 15)}\n\n{footer.format(2022)}", None),
        (None, f"{make_unique_line('d', 30)}\n\n{footer.format(2023)}", None),
        (5, f"{make_unique_line('e', 15)}\n\n{footer.format(2021)}", "elsewhere"),
    ]
    result_df = apply_quality_rules(frame(rows, DOCS_WITH_SOURCE_SCHEMA))
    expected = [
        (1, 1, 30, f"{make_unique_line('a', 30)}\n", False, True),
        (2, 2, 30, f"{make_unique_line('b', 30)}\n", False, True),
        (3, 1, 15, f"{make_unique_line('c', 15)}\n", False, False),
        (None, 1, 30, f"{make_unique_line('d', 30)}\n", False, True),
        (5, 0, 24, rows[4][1], False, True),
    ]
    columns = [
        "doc_id",
        "n_removed_lines",
        "n_kept_words",
        "kept_text",
        "base_failed",
        "kept",
    ]
    assert_same_rows(result_df.select(columns), expected)
    lenient_df = apply_quality_rules(
        frame(rows, DOCS_WITH_SOURCE_SCHEMA), LineRules(max_line_percent=100)
    )
    assert lenient_df.where("n_removed_lines > 0").isEmpty()


@pytest.mark.parametrize("unrelated", [0, 5000])
def test_unrelated_documents_do_not_affect_boilerplate_removal(
    spark, frame, tmp_path, unrelated
):
    page = make_unique_line("p", 25)
    footer = make_unique_line("f", 5)
    rare_line = make_unique_line("r", 25)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    bodies = [
        make_unique_line(f"own{i}".translate(digits_to_letters), 20)
        for i in range(4 + unrelated)
    ]
    cases = [(page, "", False)] * 4 + [(rare_line, rare_line, True)] * 3
    cases += [(f"{text}\n{footer}", text, True) for text in bodies[:4]] + [
        (text, text, True) for text in bodies[4:]
    ]
    docs = frame(
        [(doc_id, text, "host") for doc_id, (text, *_) in enumerate(cases)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = quality_rules(spark, str(tmp_path))
    expected = [(doc_id, *outcome) for doc_id, (_, *outcome) in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "kept_text", "kept"), expected)
    assert_matches_sql(result_df, sql_spec("quality_rules"), str(tmp_path))


def test_counts_duplicate_rows_once_and_handles_column_collisions(frame):
    docs = frame(
        [(1, make_unique_line("a", 25), "host", "r", "k", "d")] * 6,
        f"{DOCS_WITH_SOURCE_SCHEMA}, row string, Kept string, document string",
    )
    assert (
        apply_quality_rules(docs).select("row", "document", "kept").collect()
        == [("r", "d", True)] * 6
    )


def test_empty_table(frame):
    assert apply_quality_rules(frame([], DOCS_WITH_SOURCE_SCHEMA)).collect() == []
