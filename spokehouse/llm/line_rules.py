"""Quality rules: per-document symbol and repetition metrics, and per-host boilerplate line removal.

Only built-in column functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    isnull,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokehouse.functions.names import quoted
from spokehouse.llm.columns import (
    unpack_row,
    cast_id,
    to_valid_text,
    pack_row,
    split_words,
)
from spokehouse.operators.joins import lookup
from spokehouse.storage.scratch import Scratch, stage

SYMBOLS = "#*$%&|<>"
_NOT_BLANK = r"[^\x20\x09-\x0D]"
# Any array index fits in this many bits.
_POSITION_BITS = 31


@dataclass(frozen=True)
class LineRules:
    """Thresholds for :func:`apply_quality_rules`.

    A line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents, regardless of host
    size. A document is rejected if boilerplate removal leaves fewer than ``min_words`` words or less than
    ``min_kept_percent`` of its original words.

    ``max_line_percent`` exempts lines that appear in at most this percentage of a host's documents. It is disabled by
    default, because on a large host even a small percentage is thousands of documents.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 3
    max_line_percent: float = 0
    min_kept_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    rules: LineRules = LineRules(),
    *,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines and flag the documents to keep.

    These columns are added or replaced:

    - ``n_words``, ``word_chars``: the number of words (split on ASCII whitespace) and of code points in them.
    - ``n_symbols``: the number of characters from ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line of the text.
    - ``n_repeat_words``: the number of words covered by an n-gram of ``repeat_window`` words that repeats in the text.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``n_removed_lines``, ``n_kept_words`` and ``kept_text``: the results of boilerplate removal.
    - ``kept``: whether the document passes the base checks and has enough words left after boilerplate removal.

    Lines are compared across documents ignoring case, numeric values and non-alphanumeric characters. A line with no
    letters or digits is never removed. A null text is treated as empty and fails. Null hosts form their own group.
    Duplicate rows are all retained but count as one document; the id may be null. Texts are never truncated.
    """
    host = col(quoted(host_column))
    text = to_valid_text(text_column)
    doc_key = struct(
        cast_id(id_column).alias("id"), xxhash64(host, text).alias("content")
    ).alias("document")
    boilerplate = _find_boilerplate(
        docs.select(doc_key, xxhash64(host).alias("host"), text.alias("text")), rules
    )

    # The boilerplate table grows with the corpus, so it must not be broadcast, however well its files compress.
    df = lookup(
        docs.select(doc_key, pack_row(docs)), boilerplate.hint("merge"), "document"
    )
    df = df.select(
        "row", "removed", to_valid_text(col("row")[text_column]).alias("text")
    )
    df = df.withColumns(
        {"words": split_words(col("text")), "lines": split("text", "\n")}
    )
    removed_text = array_join(
        transform("removed", lambda index: get("lines", index)), "\n"
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    kept_text = array_join(
        transform(kept_indices, lambda index: get("lines", index)), "\n"
    )
    no_boilerplate = isnull("removed")
    n_removed_words = when(no_boilerplate, 0).otherwise(size(split_words(removed_text)))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")),
        "n_dup_lines": _evaluate_once(
            F.filter("lines", lambda line: line.rlike(_NOT_BLANK)), _count_duplicates
        ),
        "n_repeat_words": _count_repeated_words(col("words"), rules.repeat_window),
        "n_removed_lines": when(no_boilerplate, 0).otherwise(size("removed")),
        "n_kept_words": size("words") - n_removed_words,
    }
    df = df.select(
        "row",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        when(no_boilerplate, col("text")).otherwise(kept_text).alias("kept_text"),
    )
    n_words = col("n_words")
    n_kept_words = col("n_kept_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_kept_words = (n_kept_words < rules.min_words) | (
        100 * n_kept_words < rules.min_kept_percent * n_words
    )
    return unpack_row(
        df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & ~too_few_kept_words}
        )
    )


def _find_boilerplate(texts: DataFrame, rules: LineRules) -> DataFrame:
    """Return the boilerplate line numbers (``removed``) of each affected ``document``. Only hashes are shuffled."""
    lines = texts.select(
        "document", "host", posexplode(split("text", "\n")).alias("number", "line")
    )
    with Scratch(texts.sparkSession) as scratch:
        lines = scratch.stage(
            lines.withColumn("line", xxhash64(_normalise_line(col("line"))))
        )
        first_lines = lines.where("number = 0")
        lines = lines.where(col("line") != xxhash64(lit("")))
        doc_frequencies = lines.groupBy("host", "line").agg(
            count_distinct("document").alias("documents")
        )
        frequent = doc_frequencies.where(col("documents") > rules.max_line_documents)
        if rules.max_line_percent:
            host_sizes = first_lines.groupBy("host").agg(
                count_distinct("document").alias("host_documents")
            )
            frequent = lookup(frequent, host_sizes, "host", "inner")
            frequent = frequent.where(
                100 * col("documents") > rules.max_line_percent * col("host_documents")
            )
        boilerplate = lookup(
            lines,
            scratch.stage(frequent.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        return stage(
            boilerplate.groupBy("document").agg(collect_set("number").alias("removed"))
        )


def _normalise_line(line: Column) -> Column:
    """Lowercase the line, strip non-alphanumeric characters and replace each number with 0.

    Spaces are removed first, which avoids most regex matches.
    """
    alphanumeric = regexp_replace(replace(lower(line), lit(" ")), r"[^\p{L}\p{N}]+", "")
    return regexp_replace(alphanumeric, r"\p{N}+", "0")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it in a higher-order function."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _filter_repeated_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a duplicate ``key``. Entries must sort by that key first, so duplicates are adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return key(entry).eqNullSafe(prev_key) | key(entry).eqNullSafe(next_key)

        return F.filter(sorted_entries, has_duplicate)

    return _evaluate_once(sort_array(entries), keep_duplicates)


def _window_fingerprints(words: Column, window: int) -> Column:
    """Hash each n-gram of ``window`` words. Each step combines two hashes to cover up to twice as many words."""

    def combine_hashes(hashes: Column, shift: int) -> Column:
        return transform(
            hashes,
            lambda left_hash, start: xxhash64(left_hash, get(hashes, start + shift)),
        )

    fingerprints = transform(words, lambda word: xxhash64(word))
    span = 1
    while span < window:
        shift = min(span, window - span)
        fingerprints = _evaluate_once(
            fingerprints, partial(combine_hashes, shift=shift)
        )
        span = span + shift
    return F.slice(fingerprints, 1, size(words) - window + 1)


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by fingerprint, then verified on their text."""

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, window)).alias("wording"),
            start.alias("start"),
        )

    def count_covered(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(window)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeats(fingerprints: Column) -> Column:
        # Pack each fingerprint and its position into one long, since longs sort much faster than structs.
        packed = transform(
            fingerprints,
            lambda fingerprint, start: shiftleft(fingerprint, _POSITION_BITS) + start,
        )
        candidates = _filter_repeated_entries(
            packed, lambda entry: shiftright(entry, _POSITION_BITS)
        )
        repeated = _filter_repeated_entries(
            transform(candidates, resolve_ngram), lambda entry: entry["wording"]
        )
        return when(
            _count_duplicates(fingerprints) > 0,
            _evaluate_once(sort_array(repeated["start"]), count_covered),
        ).otherwise(0)

    return when(
        size(words) > window,
        _evaluate_once(_window_fingerprints(words, window), count_repeats),
    ).otherwise(0)
