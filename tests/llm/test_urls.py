"""Test URL rules on individual cases and the classifier on held-out URLs. All URLs are synthetic."""

import random

import pytest

from spokehouse.llm.queries import URL_RULES
from spokehouse.llm.urls import filter_urls, fit_url_model, label_by_host_words
from tests.comparison import assert_same_rows

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
URL_VERDICT_CASES = [
    (
        "https://A.Example.NET/en/1?x=/y#z",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?q=/en/", "example.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    (
        "http://example.com/de/\nx://net/",
        "example.com",
        "/de/\nx://net/",
        "example.com/de/",
        "block",
    ),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("://É.org/fr/#/", "É.org", "/fr/", "org/fr/", "allow"),
    ("http://net/" + "x" * 100_000, "net", "/" + "x" * 100_000, "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def untrained(frame):
    return fit_url_model(frame([], LABELLED_URLS_SCHEMA))


def test_longest_matching_rule_takes_precedence(frame, untrained):
    pages_df = frame(
        [(url, "h", "l") for url, *_ in URL_VERDICT_CASES],
        "url string, host string, length string",
    )
    result_df = filter_urls(pages_df, URL_RULES, untrained).select(
        "url", "host", "path", "rule", "verdict", "length"
    )
    assert_same_rows(result_df, [(*row, "l") for row in URL_VERDICT_CASES])


def test_tree_model_learns_feature_interactions(frame):
    rng, rows = random.Random(1), [(None, None)]
    for site_id in range(1500):
        depth = rng.randint(0, 5)
        num_params = rng.randint(0, 4)
        tld = rng.choice(["com", "org", "top"])
        url = f"http://site{site_id}.{tld}/{'dir/' * depth}?{'&'.join(['k=v'] * num_params)}"
        rows.append(
            (url, (depth > 2 and num_params > 1) or (tld == "top" and depth < 2))
        )
    model = fit_url_model(frame(rows[:1000], LABELLED_URLS_SCHEMA), max_rows=900)
    predictions = filter_urls(
        frame(rows[1000:], LABELLED_URLS_SCHEMA), {}, model
    ).collect()
    assert sum(
        (row.verdict == "block") == row.unwanted for row in predictions
    ) >= 0.97 * len(predictions)


def test_weak_labels_match_whole_words_in_host(frame):
    urls = ["http://best-CASINO7.test/", "http://roads.test/casino", None]
    labelled_df = label_by_host_words(frame([(url,) for url in urls], "url string"))
    assert [row.unwanted for row in labelled_df.collect()] == [True, False, False]


def test_accepts_empty_input_and_rejects_malformed_rule(frame, untrained):
    assert filter_urls(frame([], "url string"), URL_RULES, untrained).collect() == []
    with pytest.raises(ValueError):
        filter_urls(frame([], "url string"), {"net": "block"}, untrained)
