"""Tests for URL filtering with site rules and mined association rules. All URLs are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from meterworks.llm import urls
from meterworks.llm.queries import SITE_RULES
from meterworks.session import settings_in_force
from tests.frames import create_df, tuples
from tests.llm.corpus import sort_rows

URL_CASES = [
    (
        "https://WWW.Example.com/en/1?x=/y#z",
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://net/es/x://y", "net", "/es/x://y", "net/es/", "block"),
    ("http://a.com?q=/en/", "a.com", "", None, None),
    ("http://a.com:80/", "a.com:80", "/", None, None),
    ("http://É.planet/es/\n", "É.planet", "/es/\n", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def labelled_urls():
    """Return labelled URLs, blocked only for a "pills" host or a "free" host combined with a "bets" path."""
    rng, rows = random.Random(0), []
    for index in range(400):
        host = rng.choice(["free", "news", "shop", "pills"])
        path = rng.sample(["bets", "tips", "recipes", "maps"], 2)
        blocked = host == "pills" or host == "free" and "bets" in path
        rows.append((f"https://{host}.example.org/{'/'.join(path)}/{index}", blocked))
    return rows


def tokenize_url(url):
    host, path = re.match("[^:]*://([^/]*)([^?#]*)", url.lower()).groups()
    parts = {"host": re.findall(r"[^\W_]+", host), "path": re.findall(r"[^\W_]+", path)}
    return {
        f"{prefix}:{word}"
        for prefix, words in parts.items()
        for word in words
        if not word.isdigit()
    }


def brute_force_rules(rows):
    """Return all minimal rules (those containing no other rule) of any length, with their support."""
    postings = defaultdict(set)
    blocked_ids = {row_id for row_id, row in enumerate(rows) if row[1]}
    for row_id, (url, _) in enumerate(rows):
        for token in tokenize_url(url):
            postings[token].add(row_id)
    rule_support = {}
    queue = [((), set(range(len(rows))))]
    for rule, matched_ids in queue:
        if rule and len(matched_ids & blocked_ids) >= 0.95 * len(matched_ids):
            rule_support[rule] = len(matched_ids & blocked_ids)
            continue
        candidates = [
            ((*rule, token), matched_ids & ids)
            for token, ids in postings.items()
            if rule[-1:] < (token,)
        ]
        queue += [
            candidate
            for candidate in candidates
            if len(candidate[1] & blocked_ids) >= 5
        ]
    redundant = {
        rule
        for rule in rule_support
        for n in range(len(rule))
        if rule_support.keys() & combinations(rule, n)
    }
    return sorted(
        (list(rule), n) for rule, n in rule_support.items() if rule not in redundant
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    verdicts_df = urls.apply_site_rules(
        create_df(spark, "url STRING", URL_CASES), SITE_RULES
    )
    assert tuples(verdicts_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        URL_CASES
    )


def test_mined_rules_match_brute_force(spark):
    rows = labelled_urls()
    expected = brute_force_rules(rows)

    labelled_df = create_df(
        spark,
        "url STRING, blocked BOOLEAN",
        [*rows, *rows[:50], (None, True), (rows[0][0], None)],
    )
    assert tuples(urls.mine_rules(labelled_df), "rule_tokens", "support") == sorted(
        expected
    )
    assert [rule for rule, _ in sorted(expected)] == [
        ["host:free", "path:bets"],
        ["host:pills"],
    ]


@pytest.mark.parametrize("basket_tokens", [0, 10])
def test_rules_for_mixed_length_urls_match_brute_force(spark, basket_tokens):
    rng, rows = random.Random(0), []
    for index in range(400):
        host = rng.choice(["free", "news"])
        path = rng.sample("abcdefghijklmnopqrst", rng.choice([4, 7, 13]))
        blocked = (
            host == "free"
            and "a" in path
            or {"b", "c", "d"} <= set(path)
            or rng.random() < 0.3
        )
        rows.append((f"https://{host}.example.org/{'/'.join(path)}/{index}", blocked))
    # The "odds"/"tips" pair reaches exactly the minimum support, and only if long and short URLs are counted together.
    slugs = ["odds/tips"] * 2 + ["odds/tips/e/f/g/h/i/j/k/l/m/n"] * 3 + ["odds", "tips"]
    rows += [
        (f"https://news.example.org/{slug}/{n}", "/" in slug)
        for n, slug in enumerate(slugs)
    ]
    expected = brute_force_rules(rows)
    assert (["path:odds", "path:tips"], 5) in expected and max(
        len(rule) for rule, _ in expected
    ) > 4
    assert {("host:free", "path:a"), ("path:b", "path:c", "path:d")} <= {
        tuple(rule) for rule, _ in expected
    }
    rules_df = urls.mine_rules(
        create_df(spark, "url STRING, blocked BOOLEAN", rows),
        basket_tokens=basket_tokens,
    )
    assert tuples(rules_df, "rule_tokens", "support") == expected


def test_low_confidence_tokens_form_block_rule_across_long_path(spark):
    long_path = "/".join(f"w{n}x" for n in range(60))
    rows = [(f"http://free.org/{long_path}/bets/{n}", True) for n in range(10)] + [
        (f"http://news.org/{long_path}", False)
    ]
    rows += [
        (f"http://{site}/{n}", False)
        for site in ("free.org/maps", "news.org/bets")
        for n in range(10)
    ]
    expected = [
        ("http://free.io/bets", "block"),
        ("http://free.io/maps", "allow"),
        ("http://news.io/bets", "allow"),
    ]
    labelled_df = create_df(spark, "url STRING, blocked BOOLEAN", rows)
    verdicts_df = urls.filter_urls(
        create_df(spark, "url STRING", expected), [], labelled_df
    )
    assert tuples(verdicts_df, "url", "verdict") == expected


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_mined_rules_apply_when_no_site_rule_matches(spark, broadcast_bytes):
    long_url = "http://free.io/" + "/".join(f"w{n}x" for n in range(20_000)) + "/bets"
    expected = [("http://free.io/bets", "block")] * 2 + [
        ("http://free.io/maps", "allow"),
        (long_url, "block"),
    ]
    expected += [
        ("http://pills.com/", "allow"),
        ("http://pills.io/", "block"),
        (None, "allow"),
        ("", "allow"),
    ]
    conflicting_columns = {
        name: F.lit(1) for name in ("verdict", "tokens", "mined_rule", "_lookup_key")
    }
    pages_df = create_df(spark, "url STRING", expected).withColumns(conflicting_columns)
    labelled_df = create_df(
        spark, "url STRING, blocked BOOLEAN", [*labelled_urls(), (long_url, True)]
    )
    with settings_in_force(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        verdicts_df = urls.filter_urls(pages_df, SITE_RULES, labelled_df)
        assert tuples(verdicts_df, "url", "verdict") == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_similar_long_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"w{n}x" for n in range(60))
    labelled_df = create_df(
        spark,
        "url STRING, blocked BOOLEAN",
        [(f"http://a.org/{path}/{n}", True) for n in range(10)],
    )
    assert urls.mine_rules(labelled_df).count() == 62


def test_rules_exclude_low_confidence_tokens_shared_by_all_urls(spark):
    shared_path = "/".join(f"w{n}x" for n in range(120))
    sites = ["free.org/bets", "free.org/maps", "news.org/bets", "news.org/maps"]
    rows = [
        (f"http://{site}/{shared_path}/{n}", site == sites[0])
        for site in sites
        for n in range(15)
    ]
    rules_df = urls.mine_rules(create_df(spark, "url STRING, blocked BOOLEAN", rows))
    assert tuples(rules_df, "rule_tokens", "support") == [
        (["host:free", "path:bets"], 15)
    ]


def test_empty_input_returns_no_rows_and_default_verdict_is_allow(spark):
    assert (
        tuples(urls.filter_urls(create_df(spark, "url STRING", []), SITE_RULES)) == []
    )
    assert tuples(
        urls.filter_urls(create_df(spark, "url STRING", [("http://a.org/",)]), []),
        "verdict",
    ) == [("allow",)]
