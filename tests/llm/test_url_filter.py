"""Test URL rules on examples, and both character n-gram models against a reference implementation."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shelftag.llm import jobs
from shelftag.llm.jobs import URL_RULES
from shelftag.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    score_urls,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, lowered, random_words, table
from tests.warehouses import create_df

PAGES_SCHEMA = "page_id bigint, url string"
# Synthetic URLs mapped to their expected host, path and matching rule.
URL_CASES = {
    "https://WWW.Example.ORG/es/1?x=/en/1": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    "http://example.org/en/123#top": ("example.org", "/en/123", "example.org/en/1"),
    "http://example.org/en/213": ("example.org", "/en/213", "org/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
    "http://org/": ("org", "/", "org/"),
    "http://example.org?q=/": ("example.org", "", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "a://b.com/fr/http://c.com/de/": ("b.com", "/fr/http://c.com/de/", "com/fr/"),
    "http://É.com/de/\n😀": ("É.com", "/de/\n😀", "com/de/"),
    "http://telecom/de/": ("telecom", "/de/", None),
    "http://a.net/" + "long/" * 20_000: ("a.net", "/" + "long/" * 20_000, None),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def grams(url):
    padded = "\x02" * 3 + lowered(url) + "\x03"
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def witten_bell(urls):
    next_char_counts = defaultdict(Counter)
    for gram in (gram for url in urls for gram in grams(url)):
        for start in range(4):
            next_char_counts[gram[start:-1]][gram[-1]] += 1

    def probability(gram):
        backoff = probability(gram[1:]) if gram[1:] else 1 / 256
        counts = next_char_counts[gram[:-1]]
        return (
            (counts[gram[-1]] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    return probability


def test_rules_handle_edge_case_urls(spark):
    rows = [*enumerate(URL_CASES), *enumerate(URL_CASES), (None, "http://org/")]
    classified = classify_urls(
        documents(spark, rows, PAGES_SCHEMA), URL_RULES
    ).collect()
    assert_same_rows(
        [row[:5] for row in classified],
        [(page_id, url, *URL_CASES[url]) for page_id, url in rows],
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for row in classified:
        assert row.verdict == verdicts.get(
            row.rule, ALLOW if row.allow_chance >= 0.5 else BLOCK
        )


def test_block_rule_takes_precedence_at_equal_length(spark):
    rules = [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/xy")]
    assert (
        apply_rules(create_df(spark, "url string", [("http://a.org/xy",)]), rules)
        .first()
        .verdict
        == BLOCK
    )


def test_log_ratio_matches_witten_bell_and_generalizes_to_unlabelled_urls(spark):
    rng = random.Random(0)
    alphabets = {ALLOW: "abcdefg", BLOCK: "defgxyz"}
    true_labels = {
        "http://{}.net/{}/{}".format(*random_words(rng, 3, letters)): label
        for label, letters in list(alphabets.items()) * 400
    }
    rows = [
        (url, label if i >= 200 else None)
        for i, (url, label) in enumerate(true_labels.items())
    ]
    scored = score_urls(create_df(spark, "url string, label string", rows)).collect()

    train_rows = [(url, label) for url, label in rows if zlib.crc32(url.encode()) % 5]
    p_allow, p_block = (
        witten_bell(url for url, url_label in train_rows if url_label == label)
        for label in alphabets
    )
    for row in scored:
        log_ratios = [
            math.log(p_allow(gram) / p_block(gram)) for gram in grams(row.url)
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios))
    unlabelled = [
        (row.allow_chance, true_labels[row.url] == ALLOW)
        for row in scored
        if not dict(rows)[row.url]
    ]
    assert sum((prob >= 0.5) == allowed for prob, allowed in unlabelled) > 0.95 * len(
        unlabelled
    )
    assert sum((prob - allowed) ** 2 for prob, allowed in unlabelled) < 0.04 * len(
        unlabelled
    )


def test_million_character_url_is_fully_scored_without_broadcast_joins(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    labelled = {
        ALLOW: [f"http://a.net/abab{n}" for n in range(5)],
        BLOCK: [f"http://a.net/xyxy{n}" for n in range(5)],
    }
    long_url = "data:" + "ab" * 200_000 + "xy" * 300_000
    examples = [(url, label) for label, urls in labelled.items() for url in urls]
    df = create_df(spark, "url string, label string", [*examples, (long_url, None)])
    counts = Counter(grams(long_url))
    p_allow, p_block = (
        witten_bell(url for url in urls if zlib.crc32(url.encode()) % 5)
        for urls in labelled.values()
    )
    expected = (
        sum(
            count * math.log(p_allow(gram) / p_block(gram))
            for gram, count in counts.items()
        )
        / counts.total()
    )
    assert dict(score_urls(df).select("url", "log_ratio").collect())[
        long_url
    ] == pytest.approx(expected)


def test_models_default_to_allow_without_examples_of_both_classes(spark):
    pages_df = documents(
        spark, [(1, "http://a.com/de/"), (2, "http://a.net/de/")], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, URL_RULES).select(
        "page_id", "verdict", "allow_chance"
    )
    assert sorted(classified_df.collect()) == [(1, BLOCK, 0.5), (2, ALLOW, 0.5)]


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(documents(spark, [], PAGES_SCHEMA), []).collect() == []


def test_job_classifies_every_page(spark, small):
    assert_same_rows(
        jobs.filter_urls(spark, small).select("page_id").collect(),
        table(small, "pages", "page_id"),
    )


def test_job_applies_longest_matching_rule_or_falls_back_to_models(spark, small):
    urls = dict(table(small, "pages", "page_id", "url"))
    for row in jobs.filter_urls(spark, small).collect():
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (urls[row.page_id] or "").partition("://")[2]
        ).groups()
        matching_rules = {
            rule_host + rule_path: verdict
            for verdict, rule_host, rule_path in (
                (rule.verdict, rule.host, rule.path) for rule in URL_RULES
            )
            if f".{lowered(host)}".endswith(f".{rule_host}")
            and path.startswith(rule_path)
        }
        longest_rule = max(matching_rules, key=len, default=None)
        verdict = matching_rules.get(
            longest_rule, ALLOW if row.allow_chance >= 0.5 else BLOCK
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            lowered(host),
            path,
            longest_rule,
            verdict,
        )
