"""URL filtering with a site allowlist/blocklist and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among blocked URLs; URLs with too many tokens for it use a level-wise
(Apriori-style) search. Itemsets with enough support and confidence become rules. An inverted index keys each rule
by its rarest token, so a URL is compared only with the few rules indexed under its own tokens.
Everything here runs in the JVM.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.operators.skew import skew_join
from meterworks.session import checkpointed

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "rule_tokens array<string>, key string, support long, confidence double"


class SiteRule(NamedTuple):
    """An allow or block verdict for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def tokenize_url(url: Column) -> Column:
    """Return the URL's distinct tokens, prefixed with ``host:`` or ``path:``. Purely numeric tokens are excluded."""

    def extract_tokens(part: Column, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(part), F.lit(r"(?<![\p{L}\d])\d*+\p{L}[\p{L}\d]*"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(
            extract_tokens(extract_host(url), "host:"),
            extract_tokens(extract_path(url), "path:"),
        )
    )


def apply_site_rules(urls: DataFrame, rules: Iterable[SiteRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none matches)."""
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_urls: int = 5,
    min_confidence: float = 0.95,
    rule_tokens: int | None = None,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine blocking rules from ``labelled(url, blocked)``. The result follows ``RULES_SCHEMA``.

    A rule must match at least ``min_urls`` blocked URLs and a ``min_support`` fraction of all blocked URLs, and at least
    ``min_confidence`` of the labelled URLs it matches must be blocked. All minimal rules are returned, regardless of
    length; supersets of another rule are omitted. With near-random labels and URLs that share most of their tokens, the
    number of rules can grow exponentially; set ``rule_tokens`` to cap the rule length. ``basket_tokens`` affects only
    performance: FP-growth enumerates every subset of a frequent basket, so longer baskets use the level-wise search.

    Rows with nulls are ignored. URLs are deduplicated, and treated as blocked if any duplicate is labelled blocked.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls = checkpointed(
        urls.select(
            F.md5("url").alias("url_id"),
            "blocked",
            tokenize_url(F.col("url")).alias("tokens"),
        )
    )
    n_blocked = urls.filter("blocked").count()
    min_count = max(min_urls, math.ceil(min_support * n_blocked), 1)
    if n_blocked < min_count:
        return (
            labelled.sparkSession.range(0)
            .select(F.from_json(F.lit("{}"), RULES_SCHEMA).alias("rule"))
            .select("rule.*")
        )

    counts = [
        F.col("blocked").cast("long").alias("support"),
        (~F.col("blocked")).cast("long").alias("allowed"),
    ]
    postings = urls.select("url_id", *counts, F.explode("tokens").alias("token"))
    frequent_tokens = checkpointed(
        _compute_rule_metrics(postings, "token").filter(F.col("support") >= min_count)
    )
    key = F.col("token")
    key_urls = F.col("support") + F.col("allowed")
    level = frequent_tokens.withColumns(
        {"rule_tokens": F.array(key), "key": key, "key_urls": key_urls}
    ).drop("token")
    is_rule = F.col("confidence") >= min_confidence
    columns = ["rule_tokens", "key", "support", "confidence"]
    rules = level.filter(is_rule).select(columns)

    # A token that is a rule by itself cannot be part of a longer minimal rule, so exclude it from the baskets.
    url_tokens = postings.join(
        frequent_tokens.filter(~is_rule), "token", "left_semi"
    ).groupBy("url_id", "support", "allowed")
    url_tokens = checkpointed(
        url_tokens.agg(F.sort_array(F.collect_list("token")).alias("tokens")).filter(
            F.size("tokens") > 1
        )
    )
    baskets = checkpointed(_compute_rule_metrics(url_tokens, "tokens"))
    is_blocked = F.col("support") > 0
    is_long = F.size("tokens") > basket_tokens
    blocked_counts = dict(baskets.groupBy(is_long).agg(F.sum("support")).collect())
    n_short = blocked_counts.get(False, 0)
    n_long = blocked_counts.get(True, 0)
    # An itemset below both thresholds has total support under ``min_count``, so at least one search finds each rule.
    min_count_short = max(math.ceil(min_count * n_short / max(n_short + n_long, 1)), 1)
    min_count_long = min_count + 1 - min_count_short
    itemsets = _frequent_itemsets(
        url_tokens.filter(is_blocked & ~is_long), n_short, min_count_short
    )
    prefixes = baskets.filter(is_blocked & is_long)
    prefixes = prefixes.withColumns(
        {
            "basket": F.md5(F.array_join("tokens", " ")),
            "stem": F.array().cast("array<string>"),
        }
    )

    size = 1
    # A candidate of ``size + 1`` tokens needs that many frequent subsets at this level that are not yet rules.
    while size != rule_tokens and level.filter(~is_rule).count() > size:
        size += 1
        extended = _extend_prefixes(checkpointed(prefixes))
        frequent_in_long = (
            extended.groupBy("rule_tokens")
            .agg(F.sum("support").alias("n"))
            .filter(F.col("n") >= min_count_long)
        )
        candidates = (
            itemsets.filter(F.size("rule_tokens") == size)
            .union(frequent_in_long.select("rule_tokens"))
            .distinct()
        )
        level = _next_frequent_itemsets(
            baskets, candidates, level.filter(~is_rule), min_count
        )
        rules = rules.union(level.filter(is_rule).select(columns))
        prefixes = extended.join(
            level.filter(~is_rule), "rule_tokens", "left_semi"
        ).groupBy("basket", "support", "stem")
        prefixes = prefixes.agg(
            F.sort_array(F.collect_list("token")).alias("tokens")
        ).filter(F.size("tokens") > 1)
    return checkpointed(rules)


def _frequent_itemsets(baskets: DataFrame, n_baskets: int, min_count: int) -> DataFrame:
    """Run FP-growth and return the itemsets found in at least ``min_count`` baskets, as sorted ``rule_tokens``."""
    if n_baskets < min_count:
        return baskets.select(F.col("tokens").alias("rule_tokens")).limit(0)
    # FP-growth rounds its support threshold up to a whole count, so subtracting 0.5 gives exactly ``min_count``.
    fp_growth = FPGrowth(itemsCol="tokens", minSupport=(min_count - 0.5) / n_baskets)
    itemsets = fp_growth.fit(baskets).freqItemsets
    return checkpointed(itemsets.select(F.sort_array("items").alias("rule_tokens")))


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by every pair of its sorted ``tokens``. ``rule_tokens`` is the new ``stem`` plus ``token``."""
    exploded = prefixes.select("*", F.posexplode("tokens").alias("place", "first"))
    prefix = F.array_append("stem", F.col("first"))
    suffix = F.slice("tokens", F.col("place") + 2, F.size("tokens"))
    extended = exploded.select(
        "basket", "support", prefix.alias("stem"), F.explode(suffix).alias("token")
    )
    return extended.withColumn("rule_tokens", F.array_append("stem", F.col("token")))


def _next_frequent_itemsets(
    baskets: DataFrame, candidates: DataFrame, frontier: DataFrame, min_count: int
) -> DataFrame:
    """Evaluate candidates on all baskets and return the frequent ones that are rules or may extend to rules.

    Every subset with one token removed must be in ``frontier``, the previous level's low-confidence itemsets, and must
    match more allowed URLs. A token that excludes no allowed URL is redundant in any rule built from the candidate.
    """
    subsets = candidates.withColumn("token", F.explode("rule_tokens"))
    subsets = subsets.withColumn("part", F.array_remove("rule_tokens", F.col("token")))
    subsets = subsets.join(frontier.withColumnRenamed("rule_tokens", "part"), "part")
    aggregates = [
        F.min(F.struct("key_urls", "key")).alias("rarest"),
        F.min("allowed").alias("allowed_before"),
    ]
    candidates = subsets.groupBy("rule_tokens").agg(
        *aggregates, F.count("*").alias("n_parts")
    )
    candidates = candidates.filter(F.col("n_parts") == F.size("rule_tokens"))
    candidates = checkpointed(
        candidates.select("rule_tokens", "rarest.*", "allowed_before")
    )
    level = _compute_rule_metrics(
        _match_rules(baskets, candidates), *candidates.columns
    )
    return checkpointed(
        level.filter(
            (F.col("support") >= min_count)
            & (F.col("allowed") < F.col("allowed_before"))
        )
    )


def _compute_rule_metrics(df: DataFrame, *keys: str) -> DataFrame:
    """Sum blocked (``support``) and ``allowed`` URL counts by ``keys``. ``confidence`` is the blocked fraction."""
    totals = df.groupBy(*keys).agg(
        F.sum("support").alias("support"), F.sum("allowed").alias("allowed")
    )
    return totals.withColumn(
        "confidence", F.col("support") / (F.col("support") + F.col("allowed"))
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``tokens``.

    The index lookup identifies rows by a hash of their tokens, to avoid copying a long URL once per token.
    """
    df = df.withColumn("basket", F.xxhash64("tokens"))
    candidates = (
        df.select("basket", F.explode("tokens").alias("key"))
        .join(rules, "key")
        .distinct()
    )
    return skew_join(df, candidates, ["basket"]).filter(
        F.size(F.array_except("rule_tokens", "tokens")) == 0
    )


def apply_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mined_rule`` and ``confidence`` from the highest-confidence rule matching ``url``, or null if none does.

    Ties are broken by support. A null URL, or one without ``://``, has no tokens and matches no rule. URLs are not
    truncated, and duplicate rows are preserved. Other columns are preserved unless they share an output column's name.
    """
    tokenized = (
        urls.select("url").distinct().withColumn("tokens", tokenize_url(F.col("url")))
    )
    best_rule = F.max(
        F.struct(
            "confidence", "support", F.array_join("rule_tokens", " ").alias("rule")
        )
    )
    matches = (
        _match_rules(tokenized, rules).groupBy("url").agg(best_rule.alias("surest"))
    )
    matches = matches.select(
        "url", F.col("surest.rule").alias("mined_rule"), "surest.confidence"
    )
    return skew_join(urls.drop("mined_rule", "confidence"), matches, ["url"], "left")


def filter_urls(
    urls: DataFrame,
    site_rules: Iterable[SiteRule],
    labelled: DataFrame | None = None,
    **mining_options: float,
) -> DataFrame:
    """Add a ``verdict`` to each row: the site rule's if any, else ``block`` if a mined rule matches, else ``allow``.

    Rules are mined from ``labelled(url, blocked)``, which defaults to the URLs matched by the site rules.
    ``mining_options`` are passed to ``mine_rules``. The output also includes the columns added by ``apply_site_rules``
    and ``apply_mined_rules``. Empty input returns no rows.
    """
    with_site_rules = apply_site_rules(urls, site_rules)
    if labelled is None:
        labelled = with_site_rules.select(
            "url", (F.col("verdict") == BLOCK).alias("blocked")
        )
    with_mined_rules = apply_mined_rules(
        with_site_rules, mine_rules(labelled, **mining_options)
    )
    mined_verdict = F.when(F.col("mined_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    return with_mined_rules.withColumn("verdict", F.coalesce("verdict", mined_verdict))
