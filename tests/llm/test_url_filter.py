"""Tests for URL filtering. All URLs and page contents are synthetic."""

from __future__ import annotations

import math
import random
from itertools import permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcast.llm.queries import URL_RULES
from claimcast.llm.url_filter import (
    NaiveBayes,
    UrlRule,
    count_words,
    classify_urls,
    viterbi_split,
)
from claimcast.sources.tables import create_small_dataframe

PAGE = (
    "<p class='tag'>Best garden news, bonus tips, free roads and city library loads</p>"
)


def judge(spark, urls, rules=URL_RULES, **options):
    rows = [(url, PAGE if url else None, "extra", "extra") for url in urls]
    pages_df = create_small_dataframe(
        spark, rows, "url string, html string, host string, tokens string"
    )
    word_counts = count_words(pages_df, "html")
    classified = classify_urls(
        pages_df.repartition(3), rules, word_counts, **options
    ).collect()
    assert sorted(map(str, urls)) == sorted(str(row.url) for row in classified)
    assert all(row.tokens == "extra" for row in classified)
    return {row.url: row for row in classified}


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.integers(1, 50)),
)
def test_viterbi_split_has_maximum_likelihood(name, counts):
    def likelihood(words):
        return math.prod(counts.get(word, 26.0 ** -len(word)) / 1002 for word in words)

    splits = (
        "".join(
            letter + separator for letter, separator in zip(name, separators)
        ).split()
        for separators in product(["", " "], repeat=len(name))
    )
    words = viterbi_split(name, counts, 1000)
    assert "".join(words) == name
    assert math.isclose(likelihood(words), max(map(likelihood, splits)))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = "a" * 5000 + ".com"
    expected = {
        "https://Shop.EXAMPLE.com/en/1?x=/y": (
            "shop.example.com",
            "/en/1",
            "example.com/en/",
        ),
        "http://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com?to=http://b.net/es/": ("example.com", "", None),
        "://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None),
        "http://192.0.2.1/": ("192.0.2.1", "/", None),
        f"http://{long_host}/": (long_host, "/", "com/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    classified = judge(spark, [*expected, *expected])
    assert {
        url: (row.host, row.path, row.rule) for url, row in classified.items()
    } == expected
    verdicts = {rule.name: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, "allow") for row in classified.values()
    )


def test_model_segments_hosts_and_learns_from_cooccurrence_with_suspicious_words(
    spark, at_scale
):
    clean_names = ("gardennews", "cityroads")
    spam_names = ("bestcasinobonus", "freebets")
    clean = [
        f"http://{name}.example/news/{i}" for name in clean_names for i in range(30)
    ]
    spam = [f"http://{name}.example/win/{i}" for name in spam_names for i in range(4)]
    unlisted = "http://freebonus.example/win/"
    allowlisted = "http://freebets.example/ok"
    tied_rules = [
        UrlRule("allow", "a.example", "/"),
        UrlRule("block", "example", "/ab"),
    ]
    rules = [UrlRule("allow", "freebets.example", "/ok"), *tied_rules]
    classified = judge(
        spark, [*clean, *spam, unlisted, allowlisted, "http://a.example/ab"], rules
    )
    assert classified[spam[0]].host_words == ["best", "casino", "bonus", "example"]
    assert classified[clean[-1]].host_words == ["city", "roads", "example"]
    blocked = {url for url, row in classified.items() if row.verdict == "block"}
    assert blocked == {*spam, unlisted, "http://a.example/ab"}


def test_supervised_model_generalises_to_held_out_hosts(spark):
    topics = {True: ["bonus", "tips", "loads"], False: ["garden", "city", "library"]}
    sites = [
        (f"http://{''.join(words)}.example/", blocked)
        for blocked, topic_words in topics.items()
        for words in permutations([*topic_words, "best", "free"], 3)
    ]
    random.Random(1).shuffle(sites)
    held_out = dict(sites[:60])
    invalid_rows = [(None, True), (sites[0][0], None)]
    labelled_df = create_small_dataframe(
        spark, sites[60:] * 2 + invalid_rows, "url string, blocked boolean"
    )
    classified = judge(spark, list(held_out), labelled=labelled_df)
    assert {url: row.verdict == "block" for url, row in classified.items()} == held_out


def test_long_hosts_and_paths_are_not_truncated(spark):
    words = [
        *random.Random(2).choices(["garden", "news", "city", "library"], k=20_000),
        "casino",
    ]
    long_host = f"http://{''.join(words)}/"
    long_path = f"http://news/{'/'.join(words * 5)}"
    classified = judge(spark, [long_host, long_path])
    assert classified[long_host].host_words == words
    assert (classified[long_host].verdict, classified[long_path].verdict) == (
        "block",
        "allow",
    )


def test_naive_bayes_log_odds_match_manual_calculation(spark):
    rows = [("a", ["x", "x", "y"], True), ("b", ["y"], False), ("c", [], False)]
    df = create_small_dataframe(
        spark, rows, "address string, tokens array<string>, blocked boolean"
    )
    log_odds = {
        row.address: row.block_odds for row in NaiveBayes.fit(df).score(df).collect()
    }
    prior = 1.5 / 2.5
    x = (2.7 / 4.4) / (0.3 / 1.6)
    y = (1.7 / 4.4) / (1.3 / 1.6)
    scale = (4.4 / 0.7) / (1.6 / 0.3)
    expected = {"a": prior * x * x * y * scale**3, "b": prior * y * scale, "c": prior}
    assert log_odds == pytest.approx(
        {host: math.log(value) for host, value in expected.items()}
    )


def test_handles_empty_input(spark):
    assert judge(spark, [], rules=[]) == {}
