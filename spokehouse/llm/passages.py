"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick automata.

1. Bucket the fingerprints of all word windows to find the spans that recur in later documents.
2. Read the text of those spans from blocks of their source documents, and split it into phrases at span and block
   boundaries.
3. Hash-partition the documents into evenly sized shards. Each shard receives the phrases that its documents repeat,
   compiles them into automata, and scans all of its documents with them.

Words are removed only on an exact text match, so fingerprint collisions never cause false removals. A passage that
appears in every document is one phrase per shard, and documents are scanned only for their own shard's phrases, so the
cost is linear in the corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spokehouse.functions.names import quoted
from spokehouse.llm.batches import (
    ROW_BYTES,
    arrow_schema,
    release_free_memory,
    iter_slices,
)
from spokehouse.llm.columns import cast_id, to_valid_text, split_words
from spokehouse.llm.postings import MatchingSteps, Postings
from spokehouse.llm.words import TokenizedTexts, ranges, run_starts
from spokehouse.operators.joins import broadcast_if_small, lookup
from spokehouse.storage.scratch import eager_shuffle_cleanup, stage

SHARD_BYTES = 2 << 20
# An automaton uses about 80 bytes per phrase character.
AUTOMATON_CHARACTERS = 1 << 20
# Source documents are read in blocks of this many windows, which bounds phrase length and the text copied per phrase.
BLOCK_WINDOWS = 512
BYTES_PER_WORD = 6

_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"
# Exclusive upper bound on the word count of any Spark string.
_MAX_WORDS = 2**31
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

Span = tuple[int, int]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are found in the original input, before any
    removal. Every row is returned, with these columns added or replaced:

    - ``n_words`` and ``n_removed``.
    - ``removed_spans``: the ranges of removed words, zero-based with an exclusive ``end``.
    - ``kept_text``: the text without those words and their trailing whitespace, otherwise unchanged.

    A null text is treated as empty. Texts are never truncated. Rows with a null id have no ordering, so they are
    excluded from matching. Rows with the same id are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(
        cast_id(id_column).alias("id"), to_valid_text(text_column).alias("text")
    )
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + ROW_BYTES)).first()[0] or 0
    )
    n_shards = max(1, math.ceil(total_bytes / SHARD_BYTES))
    texts = texts.where(isnotnull("id"))
    with eager_shuffle_cleanup(docs.sparkSession):
        repeats = stage(
            _find_repeated_spans(texts, window, total_bytes // BYTES_PER_WORD)
        )
    phrases = _extract_phrases_by_shard(texts, repeats, window, n_shards)

    aliases = {
        name: f"column_{index}"
        for index, name in enumerate(docs.columns)
        if name != text_column
    }
    sharded = docs.select(
        _assign_shard(
            coalesce(cast_id(id_column), xxhash64(to_valid_text(text_column))), n_shards
        ),
        cast_id(id_column).alias("id"),
        when(isnotnull(quoted(text_column)), to_valid_text(text_column)).alias("text"),
        *(col(quoted(name)).alias(alias) for name, alias in aliases.items()),
    )
    result_schema = arrow_schema(_RESULT_SCHEMA)

    def scan(shard: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        results = pa.Table.from_pylist(
            list(_scan_shard(shard, shard_phrases, window)), result_schema
        )
        release_free_memory()
        return pa.table(
            [*shard.columns, *results.columns],
            [*shard.column_names, *results.column_names],
        )

    schema = StructType([*sharded.schema, *StructType.fromDDL(_RESULT_SCHEMA)])
    scanned = (
        sharded.groupBy("shard")
        .cogroup(phrases.groupBy("shard"))
        .applyInArrow(scan, schema)
    )
    passthrough = [
        name for name in docs.columns if name.lower() not in result_schema.names
    ]
    return scanned.select(
        *(col(aliases.get(name, "text")).alias(name) for name in passthrough),
        *result_schema.names,
    )


def _assign_shard(doc_id: Column, n_shards: int) -> Column:
    return pmod(xxhash64(doc_id), lit(n_shards)).alias("shard")


def _find_repeated_spans(texts: DataFrame, window: int, expected: int) -> DataFrame:
    """Return one row per span of windows ``[start, end)`` in ``source`` that document ``id`` repeats contiguously."""
    emit = partial(_emit_window_postings, window=window)
    schema = "id long, source long, start long, end long"
    return MatchingSteps(
        emit, _match_to_first_occurrence, _merge_windows_into_spans, schema
    ).run(texts, expected)


def _emit_window_postings(ids: np.ndarray, texts: pa.Array, window: int) -> Postings:
    fingerprints, counts = TokenizedTexts.split(texts).windows(window)
    return Postings(
        fingerprints, np.repeat(ids, counts), ranges(np.zeros_like(counts), counts)
    )


def _match_to_first_occurrence(postings: Postings) -> tuple[Postings, Postings]:
    """Keep each window's postings from its earliest document, and emit a match for each occurrence in a later one.

    A match records both document ids and the window's position in each.
    """
    indices, first_indices = postings.recurring()
    is_later = postings.holder[indices] > postings.holder[first_indices]
    later = postings.take(indices[is_later])
    first = postings.take(first_indices[is_later])
    findings = Postings(
        later.holder, first.holder, later.note * _MAX_WORDS + first.note
    )
    return postings.without(indices[is_later]), findings.take(findings.key.argsort())


def _merge_windows_into_spans(findings: Postings) -> dict:
    """Merge windows that are consecutive in both documents into a single span."""
    doc_pos, source_pos = np.divmod(findings.note, _MAX_WORDS)
    columns = findings.key, findings.holder, doc_pos - source_pos, source_pos
    order = np.lexsort(columns[::-1])
    ids, sources, shifts, source_pos = (column[order] for column in columns)
    is_start = run_starts(ids, sources, shifts) | (
        source_pos > np.roll(source_pos, 1) + 1
    )
    return {
        "id": ids[is_start],
        "source": sources[is_start],
        "start": source_pos[is_start],
        "end": source_pos[np.roll(is_start, -1)] + 1,
    }


def _extract_phrases_by_shard(
    texts: DataFrame, repeats: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Return the phrases of the repeated spans, with their ``source`` document, for each shard that needs them."""
    block_spans = _split_spans_by_block(repeats)
    shard_spans = block_spans.groupBy(
        _assign_shard(col("id"), n_shards), "source", "block"
    )
    shard_spans = shard_spans.agg(collect_set("stretch").alias("stretches"))
    sources = texts.withColumnRenamed("id", "source")
    sources = sources.join(
        broadcast_if_small(repeats.select("source").distinct()), "source", "left_semi"
    )
    schema = "shard long, source long, phrase string"
    batch_schema = arrow_schema(schema)

    def emit_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                phrases = [
                    {"shard": row["shard"], "source": row["source"], "phrase": phrase}
                    for row in batch[row_slice].to_pylist()
                    for phrase in _extract_phrases(
                        row["text"], row["stretches"], window
                    )
                ]
                yield pa.RecordBatch.from_pylist(phrases, batch_schema)

    return lookup(
        shard_spans, _split_into_blocks(sources, window), ["source", "block"], "inner"
    ).mapInArrow(emit_phrases, schema)


def _split_spans_by_block(repeats: DataFrame) -> DataFrame:
    """Return one row per source ``block`` that a span overlaps, with the block-relative window range as ``stretch``."""
    first, last = (
        expr(f"{position} div {BLOCK_WINDOWS}") for position in ("start", "(`end` - 1)")
    )
    start, end = (col(name) - col("block") * BLOCK_WINDOWS for name in ("start", "end"))
    span = array(greatest(start, lit(0)), least(end, lit(BLOCK_WINDOWS))).alias(
        "stretch"
    )
    return repeats.withColumn("block", explode(sequence(first, last))).select(
        "id", "source", "block", span
    )


def _split_into_blocks(sources: DataFrame, window: int) -> DataFrame:
    """Split each ``source`` text into one row per ``block``. Blocks overlap so that their last window is complete."""
    starts = sequence(
        lit(1), greatest(F.size("words") - window + 1, lit(1)), lit(BLOCK_WINDOWS)
    )
    blocks = transform(
        starts,
        lambda start: concat_ws(
            " ", F.slice("words", start, BLOCK_WINDOWS + window - 1)
        ),
    )
    tokenized = sources.select("source", split_words(col("text")).alias("words"))
    return tokenized.select(
        "source", posexplode(blocks).alias("block", "text")
    ).withColumn("block", cast_id("block"))


def _extract_phrases(text: str, spans: list[Span], window: int) -> Iterator[str]:
    """Yield phrases split at span boundaries, so that no two share a window and each span consists of whole phrases."""
    boundaries = sorted({position for span in spans for position in span})
    words = text.encode().split(maxsplit=boundaries[-1] + window)
    for start, end in _merge_spans(spans):
        for index in range(
            bisect_left(boundaries, start), bisect_left(boundaries, end)
        ):
            phrase = words[boundaries[index] : boundaries[index + 1] + window - 1]
            if len(phrase) >= window:
                yield b" ".join(phrase).decode()


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _scan_shard(shard: pa.Table, phrases: pa.Table, window: int) -> Iterator[dict]:
    ids = shard["id"].to_pylist()
    texts = shard["text"].fill_null("").cast(pa.large_binary()).to_pylist()
    padded_texts = [_join_and_pad_words(text.split()) for text in texts]
    # Different texts with the same id were matched as one document, so each may contain only part of a phrase.
    ids_are_ambiguous = len(set(zip(ids, texts))) > len(set(ids))
    matches: list[list[Span]] = [[] for _ in ids]
    for automaton in _build_automata(
        _min_source_by_phrase(phrases, window if ids_are_ambiguous else None)
    ):
        for doc_id, haystack, spans in zip(ids, padded_texts, matches):
            if doc_id is not None:
                spans += [
                    (end - offset, end)
                    for end, (source, offset) in automaton.iter(haystack)
                    if source < doc_id
                ]
    return map(_remove_matches, texts, padded_texts, matches)


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so only whole words match. Latin-1 gives one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _min_source_by_phrase(phrases: pa.Table, ngram_size: int | None) -> dict[str, int]:
    """Map each phrase, or each of its n-grams if ``ngram_size`` is given, to its minimum source id."""
    min_sources: dict[str, int] = {}
    for source, phrase in zip(
        phrases["source"].to_pylist(),
        phrases["phrase"].cast(pa.large_binary()).to_pylist(),
    ):
        words = phrase.split()
        size = ngram_size or len(words)
        for start in range(len(words) - size + 1):
            key = _join_and_pad_words(words[start : start + size])
            min_sources[key] = min(source, min_sources.get(key, source))
    return min_sources


def _build_automata(min_sources: Mapping[str, int]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that together cover all phrases. Each is cleared when the iterator advances."""
    pending = sorted(min_sources)
    while pending:
        automaton, n_chars = ahocorasick.Automaton(), 0
        while pending and n_chars < AUTOMATON_CHARACTERS:
            phrase = pending.pop()
            automaton.add_word(phrase, (min_sources[phrase], len(phrase) - 1))
            n_chars += len(phrase)
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _remove_matches(text: bytes, spelled: str, matches: list[Span]) -> dict:
    """Remove the matched words from ``text`` and return its result row.

    ``spelled`` is the text as returned by :func:`_join_and_pad_words`. Each match holds the offsets of its first and
    last space in that string.
    """
    spans: list[Span] = []
    if matches:
        space_offsets = np.flatnonzero(
            np.frombuffer(spelled.encode("latin-1"), np.uint8) == ord(" ")
        )
        spans = np.searchsorted(space_offsets, _merge_spans(matches)).tolist()
        is_whitespace = _IS_WHITESPACE[np.frombuffer(text, np.uint8)]
        word_starts = np.append(
            np.flatnonzero(run_starts(is_whitespace) & ~is_whitespace), len(text)
        )
        boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
        text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return {
        "n_words": spelled.count(" ") - 1,
        "n_removed": sum(end - start for start, end in spans),
        "removed_spans": [{"start": start, "end": end} for start, end in spans],
        "kept_text": text.decode(),
    }
