"""Allow or block URLs by the longest matching rule, falling back to boosted trees over lexical URL features.

Only built-in column functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from spokehouse.functions.names import quoted
from spokehouse.llm.boosted_trees import BoostedTrees
from spokehouse.llm.columns import unpack_row, to_valid_text, pack_row
from spokehouse.storage.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
# Keywords common in the hostnames of gambling, adult, pharmacy, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "slots", "lottery"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "track", "tracker", "popup"),
    *("spam", "warez", "phishing", "malware"),
)
# Rates are stored for this many of the most frequent suffixes; the rest fall back to the overall rate.
MAX_SUFFIXES = 500
# Pseudo-count of URLs used to smooth each suffix's rate towards the overall rate.
SUFFIX_SMOOTHING = 20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class SuffixRates:
    """The fraction of unwanted URLs overall, and by top-level domain (``org``) and file extension (``.html``)."""

    overall: float
    by_suffix: dict[str, float]

    def of(self, suffix: Column) -> Column:
        """Look up the rate for a suffix, falling back to the overall rate."""
        rate_map = map_from_arrays(
            lit(["/", *self.by_suffix]), lit([self.overall, *self.by_suffix.values()])
        )
        return coalesce(try_element_at(rate_map, suffix), lit(self.overall))


@dataclass(frozen=True)
class UrlModel:
    """Suffix rates and boosted trees fitted on labelled URLs."""

    suffixes: SuffixRates
    trees: BoostedTrees


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    *,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    ``rules`` maps a host and path prefix, such as ``example.org/shop/``, to ``allow`` or ``block``. A rule matches its
    host and all subdomains. The longest matching rule determines the verdict, with ties going to the longer host. If no
    rule matches, ``rule`` is null and the URL is blocked when its probability exceeds ``threshold``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows, up to
    ``?`` or ``#``. If the URL is null or has no ``://``, both are empty and the model decides. URLs are never
    truncated. All rows, including duplicates, and their other columns are preserved.
    """
    urls = _parse_urls(
        pages.select(pack_row(pages), to_valid_text(url_column).alias("url"))
    )
    urls = urls.withColumns(
        {"fitting": _match_longest_rule(rules), **_build_features(model.suffixes)}
    )
    urls = urls.withColumn("block_probability", model.trees.probability())
    verdict = coalesce(
        "fitting.verdict",
        when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    return unpack_row(
        urls.select(
            "row",
            "host",
            "path",
            "fitting.rule",
            verdict.alias("verdict"),
            "block_probability",
        )
    )


def fit_url_model(
    labelled_urls: DataFrame,
    *,
    max_rows: int = 50_000,
    url_column: str = "url",
    label_column: str = "unwanted",
) -> UrlModel:
    """Fit a model on up to ``max_rows`` distinct labelled URLs, sampled by URL hash.

    Null labels are skipped. With no labels, the model scores every URL 0.5, so the default threshold blocks none.
    """
    examples = labelled_urls.select(
        to_valid_text(url_column), col(quoted(label_column)).cast("boolean")
    ).toDF("url", "label")
    sampled_urls = (
        examples.dropna()
        .distinct()
        .orderBy(xxhash64("url"), "url", "label")
        .limit(max_rows)
    )
    with Scratch(labelled_urls.sparkSession) as scratch:
        sample = scratch.stage(_parse_urls(sampled_urls))
        suffix_rates = _compute_suffix_rates(sample)
        features = _build_features(suffix_rates)
        return UrlModel(
            suffix_rates, BoostedTrees.fit(sample.withColumns(features), list(features))
        )


def label_by_host_words(
    pages: DataFrame,
    keywords: Iterable[str] = UNWANTED_HOST_WORDS,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Generate weak labels for an unreviewed crawl: a ``url`` is ``unwanted`` if a word in its host is a keyword.

    The keywords are not model features, so the model learns what such URLs look like and generalizes to unlisted ones.
    """
    urls = _parse_urls(pages.select(to_valid_text(url_column).alias("url")))
    keyword_array = lit(list(keywords)).cast("array<string>")
    return urls.select(
        "url", arrays_overlap(split("host", "[^a-z]+"), keyword_array).alias("unwanted")
    )


def _parse_urls(urls: DataFrame) -> DataFrame:
    host = translate(
        regexp_extract("url", _HOST_AND_PATH, 1), _CAPITALS, _CAPITALS.lower()
    )
    urls = urls.withColumns(
        {"host": host, "path": regexp_extract("url", _HOST_AND_PATH, 2)}
    )
    extension = lower(regexp_extract("path", r"\.\w{1,8}\z", 0))
    return urls.withColumns(
        {
            "top_domain": regexp_extract("host", r"\.([^.]{1,63})\z", 1),
            "extension": extension,
        }
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if no rule matches."""
    if not all(
        "/" in rule[1:] and verdict in (ALLOW, BLOCK) for rule, verdict in rules.items()
    ):
        raise ValueError(f"a rule maps 'host/path' to '{ALLOW}' or '{BLOCK}'")
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    ):
        host, _, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(f"/{path}")
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _compute_suffix_rates(sample: DataFrame) -> SuffixRates:
    unwanted = col("label").cast("int")
    overall_rate = sample.agg(avg(unwanted)).first()[0] or 0.0
    smoothed_rate = (F.sum(unwanted) + SUFFIX_SMOOTHING * overall_rate) / (
        count("*") + SUFFIX_SMOOTHING
    )
    suffixes = sample.select(
        "label", explode(array("top_domain", "extension")).alias("suffix")
    )
    rates = suffixes.groupBy("suffix").agg(
        smoothed_rate.alias("rate"), count("*").alias("urls")
    )
    return SuffixRates(
        overall_rate,
        dict(rates.orderBy(desc("urls"), "suffix").drop("urls").take(MAX_SUFFIXES)),
    )


def _build_features(suffix_rates: SuffixRates) -> dict[str, Column]:
    def count_matches(column: str | Column, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    features = {
        "length": length("url"),
        "host_length": length("host"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": count_matches("url", r"\d") / greatest(length("url"), lit(1)),
        "host_digit_ratio": count_matches("host", r"\d")
        / greatest(length("host"), lit(1)),
        "entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "parameters": count_matches(
            regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), r"[^&]+"
        ),
        "top_domain_length": length("top_domain"),
        "top_domain_rate": suffix_rates.of(col("top_domain")),
        "extension_rate": suffix_rates.of(col("extension")),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / length(text)
        return acc - probability * log2(probability)

    characters = array_distinct(regexp_extract_all(text, lit("(?s)."), 0))
    return aggregate(characters, lit(0.0), add_entropy_term)
