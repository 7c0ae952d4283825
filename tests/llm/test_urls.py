"""Tests for site rules against hand-written cases and mined rules against brute force. All URLs are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from tests.support import get_physical_plan
from tillcast.llm.queries import SITE_RULES
from tillcast.llm.urls import (
    MiningSettings,
    SiteRule,
    apply_site_rules,
    classify_urls,
    mine_rules,
    tokens_of,
)
from tillcast.sources.storage import local_table

LABELLED_SCHEMA = "url string, verdict string"
SETTINGS = MiningSettings(min_support=0.05, min_confidence=0.9)
WIDE_BASKET_SETTINGS = MiningSettings(min_urls=20, min_confidence=0.9)


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(0), []
    for i in range(400):
        first, second, page = map(
            rng.choice,
            (["free", "city"], ["casino", "books", "news"], ["play", "about"]),
        )
        verdict = "block" if (first, second) == ("free", "casino") else "allow"
        rows.append((f"http://{first}-{second}.test/{page}/{i}", verdict))
    return local_table(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def mined(spark, labelled):
    ignored_rows = [
        *[tuple(labelled.first())] * 200,
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
    ]
    return mine_rules(
        labelled.union(local_table(spark, ignored_rows, LABELLED_SCHEMA)), SETTINGS
    )


def test_site_rules_handle_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.ORG/es/x?to=http://b.com/de/": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, None),
        "://com/fr/\nx": ("com", "/fr/\nx", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_site_rules(
        local_table(spark, [[url] for url in cases], "url string"), SITE_RULES
    )
    assert {row.url: row[1:] for row in actual.collect()} == cases


def test_block_takes_precedence_between_site_rules_of_equal_length(spark):
    rules = [SiteRule("allow", "a.org"), SiteRule("block", "org", "/xy")]
    assert (
        apply_site_rules(local_table(spark, [["http://a.org/xy"]], "url string"), rules)
        .first()
        .verdict
        == "block"
    )


def brute_force_rules(labelled):
    verdicts_by_itemset = {}
    for tokens, verdict in labelled.select(tokens_of(col("url")), "verdict").collect():
        for size in range(1, len(tokens) + 1):
            for itemset in combinations(sorted(tokens), size):
                verdicts_by_itemset.setdefault(itemset, []).append(verdict)
    confidence_by_rule = {
        (itemset, verdict): verdicts.count(verdict) / len(verdicts)
        for itemset, verdicts in verdicts_by_itemset.items()
        for verdict in set(verdicts)
        if verdicts.count(verdict) >= 20
        and verdicts.count(verdict) / len(verdicts) >= 0.9
    }
    return {
        (itemset, verdict): confidence
        for (itemset, verdict), confidence in confidence_by_rule.items()
        if all(
            confidence_by_rule.get((subset, verdict), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        )
    }


def test_mined_rules_match_brute_force(labelled, mined):
    expected = brute_force_rules(labelled)
    assert {
        (tuple(rule.tokens), rule.verdict): rule.confidence for rule in mined.collect()
    } == expected
    assert mined.where("verdict = 'block'").first().key_token == "host:casino"


def test_finds_jointly_predictive_tokens_despite_ten_higher_ranked_tokens(spark):
    rows = [(f"http://plain/{'ab'[i % 2]}?{i}", "allow") for i in range(300)]
    for i in range(200):
        bits = [i >> shift & 1 for shift in range(3)]
        path = "/".join(pair[bit] for pair, bit in zip(("ab", "cd", "ef"), bits))
        rows.append(
            (
                f"http://k.l.m.n.o/{path}?p&q&r&s&t&{i}",
                "block" if sum(bits) % 2 else "allow",
            )
        )
    urls = local_table(spark, rows, LABELLED_SCHEMA)
    actual = sorted(
        ((tuple(rule.tokens), rule.verdict), rule.confidence)
        for rule in mine_rules(urls, WIDE_BASKET_SETTINGS).collect()
    )
    assert ((("path:b", "path:c", "path:e"), "block"), 1) in actual
    assert actual == sorted(brute_force_rules(urls).items())


def test_mined_rule_blocks_url_when_no_site_rule_matches(spark, mined):
    long_url = f"http://{'filler-' * 20_000}casino.free.net/{'/'.join(map(str, range(20_000)))}"
    urls = ["http://casino.free.net/"] * 2 + [
        long_url,
        "http://free-casino.org/",
        "http://casino.net/free",
        "",
        None,
    ]
    pages = local_table(
        spark,
        [(url, "mine", "mine") for url in urls],
        "url string, verdict string, _best string",
    )
    classified_df = classify_urls(pages, SITE_RULES, mined)
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )
    rows = sorted(classified_df.collect(), key=lambda row: urls.index(row.url))
    assert [row.verdict for row in rows] == ["block"] * 3 + ["allow"] * 4
    assert [row.mined_rule for row in rows] == ["host:casino host:free"] * 3 + [
        None
    ] * 4
    assert {row["_best"] for row in rows} == {"mine"}


def test_many_shared_tokens_do_not_cause_rule_explosion(spark):
    shared_path = "/".join(map(str, range(1000, 1060)))
    rows = [(f"http://spam.test/{shared_path}?{i}", "block") for i in range(30)]
    rules = mine_rules(
        local_table(spark, rows, LABELLED_SCHEMA), MiningSettings(tokens_per_url=6)
    ).collect()
    tokens = ["host:spam", "host:test", *(f"path:{i}" for i in range(1000, 1060))]
    assert sorted(rule.tokens for rule in rules) == [[token] for token in tokens]


def test_support_and_confidence_include_tokens_truncated_from_baskets(labelled):
    urls = labelled.select(tokens_of(col("url")), "verdict").collect()
    rules = mine_rules(
        labelled, MiningSettings(min_support=0.02, min_confidence=0.1, tokens_per_url=3)
    ).collect()
    assert any(len(rule.tokens) > 1 for rule in rules)
    assert {"host:test", "path:play", "path:about"} <= {
        rule.tokens[0] for rule in rules if len(rule.tokens) == 1
    }
    for rule in rules:
        verdicts = [
            verdict for tokens, verdict in urls if set(rule.tokens) <= set(tokens)
        ]
        support_count = verdicts.count(rule.verdict)
        assert (rule.support, rule.confidence) == (
            support_count / len(urls),
            support_count / len(verdicts),
        )


def test_rejects_rule_supported_by_short_urls_but_contradicted_by_long_urls(spark):
    short_urls = [(f"http://x/y?{i}", "block") for i in range(20)]
    long_urls = [(f"http://x/y/a/b?{i}", "allow") for i in range(20)]
    rules = mine_rules(
        local_table(spark, short_urls + long_urls, LABELLED_SCHEMA),
        MiningSettings(tokens_per_url=2),
    ).collect()
    assert sorted((rule.tokens, rule.verdict) for rule in rules) == [
        (["path:a"], "allow"),
        (["path:b"], "allow"),
    ]


def test_uses_default_verdict_without_labels(spark):
    empty_df = local_table(spark, [], LABELLED_SCHEMA)
    rules = mine_rules(empty_df)
    assert classify_urls(empty_df, SITE_RULES, rules).collect() == []
    page = local_table(spark, [["http://a.net/"]], "url string")
    assert classify_urls(page, [], rules, default="block").first().verdict == "block"
