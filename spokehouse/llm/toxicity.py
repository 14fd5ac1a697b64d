"""Score document toxicity from the clauses matched by :mod:`spokehouse.llm.abuse_grammar`.

Training on labelled documents learns two things: additional abusive words and stems, in any language, and a
calibration curve that maps a document's points to the probability that it is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    log,
    try_divide,
    zeroifnull,
)

from spokehouse.llm.abuse_grammar import (
    GRAMMAR,
    TRIGGER_SYMBOLS,
    WORDS_BY_SYMBOL,
    Symbol,
)
from spokehouse.llm.batches import iter_slices, with_kernel_columns
from spokehouse.llm.columns import to_valid_text
from spokehouse.llm.training import sample_labelled_texts, logistic
from spokehouse.llm.words import (
    TokenizedTexts,
    extend_fingerprints,
    to_list_array,
    lengths_to_offsets,
    run_starts,
)
from spokehouse.storage.scratch import Scratch

STEM_LENGTHS = (3, 4, 5, 6, 7)
# A term is selected if fewer than this many terms with the same document frequency would look as toxic by chance.
MAX_EXPECTED_FALSE_POSITIVES = 0.25
# A learned word is classed as an insult if at least this fraction of its documents are toxic, and as rude otherwise.
INSULT_PRECISION = 0.9
# A stem is dropped as redundant if a single longer term accounts for at least this fraction of its toxic documents.
MAX_EXPLAINED = 0.8
# A document is a near-duplicate if it shares more than one MinHash value with documents that have lower ids.
MINHASH_NUM_HASHES = 8
MINHASH_SHINGLE_WORDS = 5

_SCORES_SCHEMA = "score double, points double, n_clauses long, worst_clause string"
_TERM_COUNTS_SCHEMA = "term string, is_stem boolean, documents long, toxic long, uses long, toxic_uses long"
_NON_WORD_PATTERN = r"[^\pL\pM\pN' \t\r\f\v]"


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a points-to-probability calibration curve. The defaults work for English without training.

    A word that extends one of the ``stems`` counts as rude. ``curve`` holds the logistic regression coefficients for
    the intercept, log points and log length in hundreds of tokens. A text with no points scores ``base_rate``.
    """

    insults: tuple[str, ...] = ()
    rude_words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    curve: tuple[float, ...] = (0.0, 2.0, 0.0)
    base_rate: float = 0.01

    def __call__(self, texts: pa.Array) -> dict:
        tokens = _tokens(texts)
        symbols = self._classify(tokens.vocabulary)[tokens.codes]
        boundaries = np.union1d(
            tokens.offsets, np.flatnonzero(symbols == Symbol.END) + 1
        )
        candidates = np.unique(
            np.searchsorted(
                boundaries,
                np.flatnonzero(np.isin(symbols, TRIGGER_SYMBOLS)),
                side="right",
            )
        )
        points = np.zeros(len(texts))
        clause_counts = np.zeros(len(texts), np.int64)
        worst_clauses = {}
        for start, end in zip(
            boundaries[candidates - 1].tolist(), boundaries[candidates].tolist()
        ):
            if (weight := GRAMMAR.weigh(symbols[start:end].tolist())) > 0:
                row = tokens.rows.item(start)
                points[row] += weight
                clause_counts[row] += 1
                worst_clauses[row] = max(
                    worst_clauses.get(row, ()), (weight, start, end)
                )
        excerpts = [None] * len(texts)
        for row, (_, start, end) in worst_clauses.items():
            excerpts[row] = " ".join(
                tokens.vocabulary.take(tokens.codes[start:end]).to_pylist()
            )
        score = np.maximum(
            (points > 0)
            * logistic(_calibration_features(points, tokens.counts) @ self.curve),
            self.base_rate,
        )
        return {
            "score": score,
            "points": points,
            "n_clauses": clause_counts,
            "worst_clause": excerpts,
            "tokens": tokens.counts,
        }

    @cached_property
    def _lexicon(self) -> tuple[pa.Array, np.ndarray]:
        lexicon = {
            word: symbol
            for symbol, words in WORDS_BY_SYMBOL.items()
            for word in words.split()
        }
        lexicon = dict.fromkeys(self.rude_words, Symbol.RUDE) | lexicon
        lexicon.update(
            {
                word: Symbol.INSULT
                for word in self.insults
                if lexicon.get(word) in (None, Symbol.RUDE)
            }
        )
        return pa.array(list(lexicon)), np.array(
            [*lexicon.values(), Symbol.OTHER], np.int8
        )

    def _classify(self, words: pa.Array) -> np.ndarray:
        lexicon_words, lexicon_symbols = self._lexicon
        symbols = lexicon_symbols[
            pc.index_in(words, lexicon_words).fill_null(len(lexicon_words)).to_numpy()
        ]
        for stem_length in set(map(len, self.stems)):
            has_stem = pc.is_in(
                _extract_stems(words, stem_length), pa.array(self.stems)
            )
            symbols[
                has_stem.to_numpy(zero_copy_only=False) & (symbols == Symbol.OTHER)
            ] = Symbol.RUDE
        return symbols


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` (0 to 1) and the columns behind it: ``points``, ``n_clauses`` and ``worst_clause``.

    Null or empty text matches nothing, so it gets the model's base rate and a null clause. Ties for the worst clause go
    to the last one. Texts are never truncated. All rows, including duplicates, and their other columns are preserved;
    existing columns with the output names are overwritten.
    """
    return with_kernel_columns(docs, to_valid_text(text_column), model, _SCORES_SCHEMA)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_terms: int = 50_000,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn up to ``max_terms`` words and stems and the calibration curve from up to ``max_rows`` labelled documents.

    Rows with a null id or label are skipped. Returns the default model if there are no usable labels.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.stage(
            sample_labelled_texts(
                docs, labels, label_column, max_rows, id_column, text_column
            )
        )
        sample = sample.join(
            broadcast(scratch.stage(_deduplicate_sample_ids(sample))), "id"
        )
        counts = sample.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
        counts = counts.groupBy("term", "is_stem").agg(
            *(F.sum(name).alias(name) for name in counts.columns[2:])
        )
        terms = _select_significant_terms(
            scratch.stage(counts.where("documents > 1")), max_terms
        )
        model = ToxicityModel(
            insults=tuple(
                row.term
                for row in terms
                if not row.is_stem and row.precision >= INSULT_PRECISION
            ),
            rude_words=tuple(
                row.term
                for row in terms
                if not row.is_stem and row.precision < INSULT_PRECISION
            ),
            stems=_select_non_redundant_stems(terms),
        )
        scored = (
            with_kernel_columns(
                sample, col("text"), model, "points double, tokens long"
            )
            .drop("text")
            .toArrow()
        )
    return _calibrate(
        model,
        *(
            scored.sort_by("id")[name].to_numpy()
            for name in ("points", "tokens", "label")
        ),
    )


def _calibration_features(points: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(points)),
            np.log(np.where(points > 0, points, 1)),
            np.log((token_counts + 1) / 100),
        ]
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word longer than that, and an empty string for other words."""
    return pc.if_else(
        pc.greater(pc.utf8_length(words), length),
        pc.utf8_slice_codeunits(words, 0, length),
        "",
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words and single non-word characters. A newline ends a clause."""
    texts = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "’", "'"), "\n", "."
    )
    return TokenizedTexts.split(
        pc.replace_substring_regex(texts, _NON_WORD_PATTERN, r" \0 ")
    )


def _deduplicate_sample_ids(sample: DataFrame) -> DataFrame:
    """Return the ids left after MinHash deduplication, keeping the lowest id among near-duplicates.

    Duplicates would make every rare word in a single toxic text look significant.
    """
    signatures = with_kernel_columns(
        sample, col("text"), _compute_minhash, "sketch array<long>"
    )
    # A plain explode would make Spark filter out empty signatures first, which runs the kernel a second time.
    hashes = signatures.select("id", explode_outer("sketch").alias("hash"))
    min_ids = hashes.groupBy("hash").agg(F.min("id").alias("id"))
    return (
        min_ids.groupBy("id")
        .count()
        .where(col("count") >= MINHASH_NUM_HASHES - 1)
        .select("id")
    )


def _compute_minhash(texts: pa.Array) -> dict:
    shingles, counts = TokenizedTexts.split(texts).windows(
        MINHASH_SHINGLE_WORDS, keep_short=True
    )
    hashes = shingles.view(np.uint64)
    starts = lengths_to_offsets(counts)[:-1][counts > 0]
    min_hashes = []
    for _ in range(MINHASH_NUM_HASHES):
        hashes = extend_fingerprints(hashes, np.uint64(1))
        min_hashes.append(np.minimum.reduceat(hashes, starts).view(np.int64))
    return {
        "sketch": to_list_array(
            np.column_stack(min_hashes).ravel(),
            lengths_to_offsets((counts > 0) * MINHASH_NUM_HASHES),
        )
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice document and term frequencies of each word and stem, overall and in toxic documents."""
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            tokens = _tokens(batch["text"][batch_slice])
            labels = batch["label"][batch_slice].to_numpy(zero_copy_only=False)
            for stem_length in (None, *STEM_LENGTHS):
                terms = (
                    _extract_stems(tokens.vocabulary, stem_length)
                    if stem_length
                    else tokens.vocabulary
                ).dictionary_encode()
                term_ids = terms.indices.to_numpy().astype(np.int64)[tokens.codes]
                num_terms = len(terms.dictionary)
                term_doc_pairs = np.sort(term_ids * len(labels) + tokens.rows)
                doc_term_ids, doc_indices = np.divmod(
                    term_doc_pairs[run_starts(term_doc_pairs)], len(labels)
                )
                counts = {
                    "term": terms.dictionary,
                    "is_stem": np.full(num_terms, stem_length is not None),
                    "documents": np.bincount(doc_term_ids, minlength=num_terms),
                    "toxic": np.bincount(
                        doc_term_ids[labels[doc_indices]], minlength=num_terms
                    ),
                    "uses": np.bincount(term_ids, minlength=num_terms),
                    "toxic_uses": np.bincount(
                        term_ids[labels[tokens.rows]], minlength=num_terms
                    ),
                }
                yield pa.record_batch(counts).filter(pc.not_equal(terms.dictionary, ""))


def _select_significant_terms(term_counts: DataFrame, max_terms: int) -> list[Row]:
    """Select terms significantly associated with toxic documents, using the Chernoff bound on the binomial tail.

    In a large sample, significance alone would admit words that are merely topical. The toxic fraction of a term's
    occurrences must therefore also be at least halfway between the baseline rate and 1.
    """
    terms_per_frequency = term_counts.groupBy("documents").agg(
        count("*").alias("peers")
    )
    baseline = term_counts.agg(try_divide(F.sum("toxic"), F.sum("documents"))).first()[
        0
    ]
    if baseline in (None, 0, 1):
        return []
    toxic = col("toxic")
    non_toxic = expr("documents - toxic")
    precision = expr("toxic / documents")
    log_likelihood_ratio = toxic * log(precision / baseline) + zeroifnull(
        non_toxic * log((1 - precision) / (1 - baseline))
    )
    candidates = term_counts.where(
        (precision > baseline) & (expr("toxic_uses / uses") >= (1 + baseline) / 2)
    )
    # Safe to broadcast: the number of distinct frequencies is bounded by the sample size.
    candidates = candidates.join(broadcast(terms_per_frequency), "documents")
    significant = candidates.where(
        log_likelihood_ratio >= log(col("peers") / MAX_EXPECTED_FALSE_POSITIVES)
    )
    ranked = significant.orderBy(log_likelihood_ratio.desc(), "term", "is_stem")
    return ranked.select("term", "is_stem", "toxic", precision.alias("precision")).take(
        max_terms
    )


def _select_non_redundant_stems(terms: list[Row]) -> tuple[str, ...]:
    """Return the stems whose toxic documents are not mostly covered by a single learned word or longer stem."""
    rarest_first = sorted(terms, key=lambda row: row.toxic)
    max_covered = {
        row.term[:length]: row.toxic
        for row in rarest_first
        for length in STEM_LENGTHS
        if length < len(row.term)
    }
    return tuple(
        row.term
        for row in terms
        if row.is_stem and max_covered.get(row.term, 0) < MAX_EXPLAINED * row.toxic
    )


def _calibrate(
    model: ToxicityModel,
    points: np.ndarray,
    token_counts: np.ndarray,
    labels: np.ndarray,
) -> ToxicityModel:
    """Fit the calibration curve by MAP estimation, with a unit normal prior centred on the model's current curve."""
    has_match = points > 0
    prior = np.array(model.curve)
    features = _calibration_features(points[has_match], token_counts[has_match])
    # Using the upper bound on the logistic loss Hessian guarantees that every step improves the fit.
    step_size = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    weights, step = prior.copy(), np.ones(len(prior))
    while np.abs(step).max() > 1e-6:
        step = step_size @ (
            features.T @ (labels[has_match] - logistic(features @ weights))
            - (weights - prior)
        )
        weights += step
    base_rate = (labels[~has_match].sum() + model.base_rate) / ((~has_match).sum() + 1)
    return replace(model, curve=tuple(weights.tolist()), base_rate=float(base_rate))
