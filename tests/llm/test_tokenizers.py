"""Test token counts and IDs against SentencePiece, and N-best segmentations against brute-force enumeration."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import bpe_transducer, token_counts
from spokehouse.llm.pieces import SPACE_MARK, PieceModel
from spokehouse.llm.segmentation import Encoder, decode, encode
from spokehouse.llm.token_counts import TokenCounter, count_tokens, prefix_scan
from tests.comparison import assert_same_rows
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_random_words

TEXT_LISTS_STRATEGY = st.lists(
    st.text() | st.text(" ▁\r\n-=aeht.1é", max_size=400), min_size=1, max_size=5
)
SHORT_TEXTS = ["the other one", "a a a a", "hi  there ", "x", "🙂𝔘", "", "aaaaaaaaa"]
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel.load(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def counter(model):
    return TokenCounter(model)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model, n_best=6)


@pytest.fixture(scope="module")
def likelihood_encoder(model):
    return Encoder(model, n_best=6, follow_merges=False)


def make_edge_case_and_long_rows():
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, " ".join(generate_random_words(random.Random(1), 500_000))),
    ]
    return [(*row, "clash") for row in rows + rows[3:6]]


def make_texts_covering_vocab(model):
    pieces = list(model.ids)
    random.Random(1).shuffle(pieces)
    spaced_texts = [
        "".join(pieces[start : start + 20]) for start in range(0, len(pieces), 20)
    ]
    repeated_chars = [char * length for char in " -=*a0" for length in range(1, 70)]
    return (
        spaced_texts,
        [text.replace(" ", "") for text in spaced_texts],
        repeated_chars,
    )


def all_segmentations(text, model):
    if not text:
        return [[]]
    prefixes = [
        text[:end] for end in range(1, len(text) + 1) if text[:end] in model.ids
    ]
    fallback_ids = [model.byte_ids[byte] for byte in text[0].encode()]
    candidates = [(piece, [model.ids[piece]]) for piece in prefixes] or [
        (text[0], fallback_ids)
    ]
    return [
        ids + rest
        for piece, ids in candidates
        for rest in all_segmentations(text[len(piece) :], model)
    ]


@deterministic_settings
@given(TEXT_LISTS_STRATEGY)
def test_token_counts_match_sentencepiece_on_arbitrary_text(counter, library, texts):
    assert counter(pa.array(texts))["n_tokens"].tolist() == list(
        map(len, library.encode(texts))
    )


def test_token_counts_match_sentencepiece_across_vocab(model, library, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARACTERS", 5)
    monkeypatch.setattr(bpe_transducer, "MAX_STATES", 1000)
    counter = TokenCounter(model)
    for texts in make_texts_covering_vocab(model):
        assert counter(pa.array(texts))["n_tokens"].tolist() == list(
            map(len, library.encode(texts))
        )


def test_prefix_scan_matches_sequential_state_transitions():
    transitions, counts = np.random.default_rng(1).integers(0, 4, (2, 37, 4))
    state, running_totals = 0, [0]
    for transition, count in zip(transitions, counts):
        running_totals.append(running_totals[-1] + count[state])
        state = transition[state]
    assert prefix_scan(transitions, counts).tolist() == running_totals[1:]


def test_count_tokens_handles_edge_case_long_and_duplicate_rows(
    frame, model_path, library
):
    rows = make_edge_case_and_long_rows()
    docs_df = frame(rows, f"{DOCS_SCHEMA}, n_tokens string")
    counts_df = count_tokens(docs_df, model_path).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(text.encode()), len(library.encode(text)))
            for doc_id, text in texts
        ],
    )


@pytest.mark.parametrize("text", [*SHORT_TEXTS, "née ไ▁t"])
def test_n_best_matches_brute_force_likelihood_ranking(likelihood_encoder, model, text):
    result = pa.table(
        likelihood_encoder(pa.array(["other words first", text]))
    ).to_pylist()[1]
    paths = [result, *result["alternatives"]]
    candidates = all_segmentations(f" {text}" if text else "", model)

    def score(ids):
        return -likelihood_encoder._index.costs[ids].sum() * 1e-6

    top_scores = sorted(map(score, candidates), reverse=True)[:6]
    assert [path["log_probability"] for path in paths] == pytest.approx(top_scores)
    assert [score(path["piece_ids"]) for path in paths] == pytest.approx(top_scores)
    assert all(path["piece_ids"] in candidates for path in paths)
    assert len({tuple(path["piece_ids"]) for path in paths}) == len(paths)


@pytest.mark.parametrize("text", [*SHORT_TEXTS, "réeuxment", "thheingor", "       a"])
def test_n_best_minimizes_deviations_from_bpe_merges(encoder, model, library, text):
    result = pa.table(encoder(pa.array(["other words first", text]))).to_pylist()[1]
    paths = [result, *result["alternatives"]]
    candidates = all_segmentations(f" {text}" if text else "", model)

    def deviates_from_bpe(ids):
        bpe_ids = library.encode(library.decode(ids)) or [model.ids[" "]]
        return not library.is_byte(ids[-1]) and bpe_ids[-1] != ids[-1]

    def rank(ids):
        return (
            sum(map(deviates_from_bpe, accumulate([piece] for piece in ids))),
            encoder._index.costs[ids].sum(),
        )

    top_ranks = sorted(map(rank, candidates))[:6]
    assert [rank(path["piece_ids"]) for path in paths] == top_ranks
    assert [path["log_probability"] for path in paths] == pytest.approx(
        [-cost * 1e-6 for _, cost in top_ranks]
    )
    assert all(path["piece_ids"] in candidates for path in paths)
    assert len({tuple(path["piece_ids"]) for path in paths}) == len(paths)


@deterministic_settings
@given(TEXT_LISTS_STRATEGY)
def test_best_ids_match_sentencepiece_on_arbitrary_text(encoder, library, texts):
    texts = [text.replace(SPACE_MARK, " ") for text in texts]
    assert encoder(pa.array(texts))["piece_ids"].to_pylist() == library.encode(texts)


def test_best_ids_match_sentencepiece_across_vocab(model, library):
    encoder = Encoder(model, n_best=1)
    for texts in make_texts_covering_vocab(model):
        assert encoder(pa.array(texts))["piece_ids"].to_pylist() == library.encode(
            texts
        )


@deterministic_settings
@given(TEXT_LISTS_STRATEGY)
def test_sentencepiece_decodes_every_segmentation_to_original_text(
    encoder, likelihood_encoder, library, texts
):
    for encode_batch in (encoder, likelihood_encoder):
        for text, row in zip(
            texts, pa.table(encode_batch(pa.array(texts))).to_pylist()
        ):
            assert row["round_trip"]
            assert {
                library.decode(path["piece_ids"])
                for path in [row, *row["alternatives"]]
                if text
            } <= {text}


def test_round_trip_handles_edge_case_long_and_duplicate_rows(frame, model_path):
    rows = make_edge_case_and_long_rows()
    encoded_df = encode(
        frame(rows, f"{DOCS_SCHEMA}, piece_ids string"), model_path, n_best=2
    )
    decoded_df = decode(encoded_df, model_path).select(
        "doc_id", "decoded_text", "round_trip"
    )
    assert_same_rows(
        decoded_df, [(doc_id, text or "", True) for doc_id, text, _ in rows]
    )


def test_decode_handles_null_special_and_invalid_ids(frame, model, model_path, library):
    rows = [
        (None,),
        ([],),
        ([1, None, *library.encode("so it is"), -4, 99_999, 2],),
        ([model.byte_ids[0xFF]],),
    ]
    decoded_df = decode(frame(rows, "piece_ids array<int>"), model_path)
    assert [row.decoded_text for row in decoded_df.collect()] == [
        "",
        "",
        "so it is",
        "�",
    ]


def test_empty_input_returns_no_rows(frame, model_path):
    assert count_tokens(frame([], DOCS_SCHEMA), model_path).collect() == []
    assert (
        decode(encode(frame([], DOCS_SCHEMA), model_path), model_path).collect() == []
    )
