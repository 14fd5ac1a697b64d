"""Test clause-level grammar scoring, and the toxicity and quality classifiers on unseen data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm.abuse_grammar import CASCADE, GRAMMAR, Symbol
from spokehouse.llm.additive_model import AdditiveModel
from spokehouse.llm.quality import FEATURES, fit_quality, score_quality, text_features
from spokehouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_random_words

# These clauses are synthetic test data.
EXPECTED_CLAUSE_SCORES = {
    "What an idiot.": 1.0,
    "You are an idiot!": 2.5,
    "Idiot, you": 2.5,
    "You are not an idiot.": 0.1,
    "You aren’t an idiot.": 0.1,
    "No, idiot.": 1.0,
    'She said: "you are an idiot"': 0.25,
    "I said you are an idiot": 2.5,
    "He said nothing. You moron.": 2.5,
    "It is not\nan idiot": 1.0,
    "I will hurt you": 2.0,
    "I will never hurt you": 0.05,
    "This will kill the process": 0.5,
    "Falls can hurt you": 0.0,
    "Take out the trash": 0.5,
    "An idiotype is a word from immunology": 0.0,
}
OPERATORS = [
    (fit_toxicity, score_toxicity, "toxic"),
    (fit_quality, score_quality, "quality"),
]


@pytest.mark.parametrize(("clause", "points"), EXPECTED_CLAUSE_SCORES.items())
def test_toxicity_points_depend_on_clause_context(clause, points):
    result = ToxicityModel()(pa.array(["not", clause, "you"]))
    assert result["points"].tolist() == pytest.approx([0, points, 0])
    assert (result["score"][1] >= 0.3) == (points >= 1)


def test_composed_grammar_matches_sequential_transducers():
    rng = random.Random(1)
    for _ in range(500):
        clause = rng.choices(list(Symbol), k=12)
        symbols, total_weight = clause, 0.0
        for transducer in CASCADE:
            state, output_symbols = transducer.start, []
            for symbol in symbols:
                state, output, weight = transducer.step(state, symbol)
                output_symbols.append(output)
                total_weight += weight
            symbols = output_symbols
        assert GRAMMAR.weigh(clause) == pytest.approx(total_weight)


def test_learns_insults_and_ignores_benign_words_in_duplicated_text(frame):
    # These insults are synthetic test data.
    rng = random.Random(1)
    insults = ["grumpf", "blargh", "zwonk"]
    texts = [
        generate_random_words(rng, 40) + rng.sample(insults, 2 * (doc_id % 8 == 0))
        for doc_id in range(400)
    ]
    texts += [[*generate_random_words(rng, 40), "harmless", "zwonk"]] * 50
    labels = [(doc_id, int(doc_id % 8 == 0 or doc_id >= 400)) for doc_id in range(450)]
    model = fit_toxicity(
        frame(enumerate(map(" ".join, texts)), DOCS_SCHEMA),
        frame(labels, "doc_id long, toxic int"),
    )
    assert sorted(model.insults) == sorted(insults)
    scores = model(pa.array(["Blargh, and grumpf.", "not a grumpf", "harmless"]))[
        "score"
    ]
    assert (scores >= 0.3).tolist() == [True, False, False]


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    accuracy = {}
    for num_pairs in (0, 1):
        model = AdditiveModel.fit(features[:3000], labels[:3000], pairs=num_pairs)
        accuracy[num_pairs] = np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )
    assert (1, 3) in model.tables
    assert accuracy[0] < 0.6 and accuracy[1] > 0.93


def test_text_features_match_expected_values():
    features = text_features(pa.array(["go", "go go go go\nSTOP #1!\ngo go go go", ""]))
    expected = {
        "capitals": 4 / 32,
        "top_word": 0.8,
        "doubled_words": 0.6,
        "repeated_lines": 1 / 3,
    }
    expected |= {"repeated_trigrams": 3 / 8, "distinct_words": 0.3, "word_length": 2.3}
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert [features[name][2] for name in FEATURES] == [0] * len(FEATURES)


def test_detects_abuse_at_end_of_long_text(frame):
    docs = frame([(1, "fine words. " * 400_000 + "You moron!")], DOCS_SCHEMA)
    assert score_toxicity(docs, ToxicityModel()).select(
        "n_clauses", "worst_clause"
    ).first() == (1, "you moron !")


@pytest.mark.parametrize(("fit", "score", "label"), OPERATORS)
def test_handles_edge_cases_long_texts_and_duplicate_rows(frame, fit, score, label):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (90, "long text " * 300_000),
    ]
    docs = frame(
        [(*row, "x", "y") for row in rows], f"{DOCS_SCHEMA}, score string, label string"
    )
    labels = [
        (None, 1),
        (0, 1),
        (1, 0),
        (2, None),
        (4, 1),
        (4, 0),
        (7, 0),
        (8, 1),
        (90, 0),
        (1000, 1),
    ]
    scored_rows = (
        score(docs, fit(docs, frame(labels, f"doc_id long, {label} int")))
        .select("score", "label")
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.label == "y" for row in scored_rows
    )


@pytest.mark.parametrize(("fit", "score", "label"), OPERATORS)
def test_empty_tables(frame, fit, score, label):
    model = fit(frame([], DOCS_SCHEMA), frame([], f"doc_id long, {label} int"))
    assert score(frame([], DOCS_SCHEMA), model).collect() == []
    assert (
        score(frame([(1, None)], DOCS_SCHEMA), model).first().score
        == {"toxic": 0.01, "quality": 0.5}[label]
    )
