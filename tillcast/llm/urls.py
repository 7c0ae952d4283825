"""Allowing or blocking URLs by site rules and by association rules mined from labels, with built-in functions only.

Site rules are written by hand and always win. For the other URLs, FP-growth finds the combinations of host, path and
query tokens that go with a label, and each URL looks up the rules that are filed under one of its tokens.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillcast.llm.frames import sanitize_text, get_unique_column_name
from tillcast.sources.storage import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
VERDICTS = (ALLOW, BLOCK)
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
QUERY_STRING_PATTERN = r"://[^?#]*\?([^#]*)"
# A larger index of rules is joined like any table.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host and all its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}.")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningSettings:
    """A rule must hold for ``min_support`` of the labelled URLs, ``min_urls`` at least, with ``min_confidence``.

    Rules are sought among all combinations of all tokens. ``tokens_per_url`` divides the work and never changes them:
    FP-growth takes so many of each URL's most telling frequent tokens, and URLs with more are searched level by level.
    """

    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.95
    tokens_per_url: int = 10


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return translate(
        regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def tokens_of(url: Column) -> Column:
    """The distinct words and numbers of a URL, marked by the part they stand in, as in ``host:casino``."""

    def marked(part: Column, mark: str) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+|\p{N}+"), 0)
        return transform(words, lambda word: concat(lit(f"{mark}:"), word))

    parts = {
        "host": extract_host(url),
        "path": path_of(url),
        "query": regexp_extract(url, QUERY_STRING_PATTERN, 1),
    }
    return array_distinct(concat(*(marked(part, mark) for mark, part in parts.items())))


def apply_site_rules(
    pages: DataFrame, rules: Sequence[SiteRule], url: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest rule that fits, or nulls.

    Of two equally long rules, one that blocks wins. A null URL has an empty host and path.
    """
    host, path = col("host"), col("path")

    def outcome(rule: SiteRule) -> Column:
        fits = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return when(fits, array(lit(str(rule)), lit(rule.verdict)))

    ranked = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    winner = coalesce(*map(outcome, ranked), lit(None).cast("array<string>"))
    located = pages.withColumns(
        {"host": extract_host(sanitize_text(url)), "path": path_of(sanitize_text(url))}
    )
    return located.withColumns({"rule": winner[0], "verdict": winner[1]})


def _broadcast_if_small(entries: DataFrame) -> DataFrame:
    return broadcast(entries) if entries.count() <= MAX_BROADCAST_ROWS else entries


def _build_baskets(
    examples: DataFrame, n_urls: int, n_blocked: int, min_count: int, width: int
) -> DataFrame:
    """For each labelled URL, its verdict and most telling frequent tokens as ``items``; the others are ``spare``."""
    tokens = examples.select("example", "verdict", explode("tokens").alias("token"))
    blocked = count_if(col("verdict") == BLOCK).alias("blocked")
    counts = tokens.groupBy("token").agg(count("*").alias("n"), blocked)
    surprise = F.abs(col("blocked") - col("n") * (n_blocked / n_urls)) / sqrt("n")
    frequent = materialize(
        counts.where(col("n") >= min_count).select("token", surprise.alias("surprise")),
        "tokens",
    )
    rank = row_number().over(
        Window.partitionBy("example", "verdict").orderBy(desc("surprise"), "token")
    )
    ranked = tokens.join(frequent, "token").withColumn("telling", rank <= width)
    sides = col("telling"), ~col("telling")
    kept, spare = (array_sort(collect_set(when(side, col("token")))) for side in sides)
    baskets = ranked.groupBy("example", "verdict").agg(
        kept.alias("kept"), spare.alias("spare")
    )
    return materialize(
        baskets.select(array_append("kept", col("verdict")).alias("items"), "spare"),
        "baskets",
    )


def _prune_redundant_itemsets(tallies: DataFrame, simpler: DataFrame) -> DataFrame:
    """The ``tallies`` that, without any one of their tokens, are among ``simpler`` and have more URLs against them."""
    rests = simpler.select(
        col("sought").alias("rest"), "verdict", col("against").alias("against_rest")
    )
    by_token = tallies.withColumn("token", explode("sought"))
    met = by_token.withColumn("rest", expr("array_remove(sought, token)")).join(
        rests, ["rest", "verdict"]
    )
    helping = (
        met.where(col("against") < col("against_rest"))
        .groupBy(*tallies.columns)
        .count()
    )
    return helping.where(col("count") == size("sought")).drop("count")


def _mine_wide_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Every itemset of the baskets with spare tokens that could make a rule, counted over all whole baskets.

    Combinations grow by one token per level. A token that excludes no URL of the other verdict cannot raise the
    confidence of a combination, nor of any that contains it, so such a combination is given up without loss.
    """
    tokens = array_except(concat("items", "spare"), lit(list(VERDICTS))).alias("tokens")
    sides = (
        count_if(element_at("items", -1) == verdict).alias(verdict)
        for verdict in VERDICTS
    )
    holders = baskets.groupBy(tokens, (size("spare") > 0).alias("wide")).agg(*sides)
    holders = holders.withColumn("sought", array().cast("array<string>"))
    levels = []
    growing = None
    later = F.filter(
        "tokens", lambda token: token > coalesce(array_max("sought"), lit(""))
    )
    by_verdict = stack(lit(2), lit(ALLOW), ALLOW, BLOCK, lit(BLOCK), BLOCK, ALLOW)
    while True:
        holders = materialize(holders, "holders").withColumn("token", explode(later))
        holders = holders.withColumn(
            "sought", array_append("sought", col("token"))
        ).drop("token")
        sums = (F.sum(verdict).alias(verdict) for verdict in VERDICTS)
        counts = (
            holders.groupBy("sought")
            .agg(F.max("wide").alias("wide"), *sums)
            .where("wide")
        )
        tallies = counts.select(
            "sought", by_verdict.alias("verdict", "freq", "against")
        )
        tallies = tallies.where(col("freq") >= min_count)
        levels.append(
            materialize(
                _prune_redundant_itemsets(tallies, growing) if levels else tallies,
                "level",
            )
        )
        growing = levels[-1].where("against > 0")
        if growing.isEmpty():
            break
        growing = _broadcast_if_small(growing)
        holders = holders.join(growing, "sought", "left_semi")
    found = reduce(lambda some, more: some.union(more), levels)
    with_verdict = found.select(
        sort_array(array_append("sought", col("verdict"))).alias("items"), "freq"
    )
    return with_verdict.union(found.select("sought", col("freq") + col("against")))


def _extend_with_overflow_tokens(
    itemsets: DataFrame, baskets: DataFrame, min_count: int
) -> DataFrame:
    """The ``itemsets`` counted over whole baskets, and those that only the spare tokens make frequent."""
    wide = materialize(
        baskets.where(size("spare") > 0).groupBy("items", "spare").count(),
        "wide-baskets",
    )
    if wide.isEmpty():
        return itemsets
    combinations = itemsets.where(size(array_except("items", lit(list(VERDICTS)))) > 1)
    index = combinations.select(
        col("items").alias("sought"), explode("items").alias("token")
    )
    meetings = wide.withColumn("token", explode("spare")).join(
        _broadcast_if_small(index), "token"
    )
    # A basket meets a combination once per spare token in it, and counts at the first of them.
    lacking = array_except("sought", "items")
    missed = meetings.where(
        (array_min(lacking) == col("token"))
        & (size(array_except(lacking, "spare")) == 0)
    )

    token = col("token")
    verdict = element_at("items", -1)
    tokens = baskets.withColumn("token", explode(concat("items", "spare"))).where(
        token != verdict
    )
    singles = tokens.select(explode(array(array(token), array(token, verdict))), lit(1))
    counts = combinations.union(missed.select("sought", "count")).union(singles)
    totals = counts.groupBy(sort_array("items").alias("items")).agg(
        F.sum("freq").alias("freq")
    )
    whole = totals.where(col("freq") >= min_count).union(
        _mine_wide_itemsets(baskets, min_count)
    )
    return materialize(whole.distinct(), "whole-itemsets")


def _select_confident_rules(
    itemsets: DataFrame, n_urls: int, min_confidence: float
) -> DataFrame:
    """The confident rules from tokens to a verdict, less those that do no better than a rule with one token fewer."""
    verdicts = lit(list(VERDICTS))
    counted = itemsets.select(
        array_sort(array_except("items", verdicts)).alias("tokens"),
        get(array_intersect("items", verdicts), 0).alias("verdict"),
        "freq",
    )
    totals = counted.where(col("verdict").isNull()).select(
        "tokens", col("freq").alias("total")
    )
    rules = counted.dropna(subset="verdict").join(totals, "tokens")
    rules = rules.withColumns(
        {"support": col("freq") / n_urls, "confidence": col("freq") / col("total")}
    )
    rules = materialize(
        rules.where(col("confidence") >= min_confidence).drop("freq", "total"),
        "confident",
    )

    rarity = totals.where(size("tokens") == 1).select(
        col("tokens")[0].alias("token"), "total"
    )
    simpler = rules.select(
        col("tokens").alias("rest"),
        "verdict",
        col("confidence").alias("simpler_confidence"),
    )
    by_token = rules.withColumn("token", explode("tokens")).withColumn(
        "rest", expr("array_remove(tokens, token)")
    )
    judged = (
        by_token.join(rarity, "token")
        .join(simpler, ["rest", "verdict"], "left")
        .groupBy(*rules.columns)
        .agg(
            F.min(struct("total", "token"))["token"].alias("key_token"),
            F.max("simpler_confidence").alias("rival"),
        )
    )
    return judged.where(col("confidence") > coalesce("rival", lit(0.0))).drop("rival")


def mine_rules(
    labelled: DataFrame,
    settings: MiningSettings = MiningSettings(),
    url: str = "url",
    label: str = "verdict",
) -> DataFrame:
    """Rules of ``tokens``, ``verdict``, ``support``, ``confidence`` and their rarest token, ``key_token``.

    All URLs labelled allow or block take part, each pair of URL and label once. Without any there are no rules.
    """
    examples = labelled.select(
        sanitize_text(url).alias("url"), col(label).cast("string").alias("verdict")
    )
    examples = examples.where(col("verdict").isin(*VERDICTS)).distinct()
    with scratch_scope(labelled.sparkSession) as keep:
        tokens = tokens_of(col("url")).alias("tokens")
        examples = materialize(
            examples.select(xxhash64("url").alias("example"), "verdict", tokens),
            "examples",
        )
        n_urls, n_blocked = examples.agg(
            count("*"), count_if(col("verdict") == BLOCK)
        ).first()
        n_urls = max(n_urls, 1)
        min_count = max(settings.min_urls, math.ceil(settings.min_support * n_urls))
        baskets = _build_baskets(
            examples, n_urls, n_blocked, min_count, settings.tokens_per_url
        )
        if n_baskets := baskets.count():
            itemsets = (
                FPGrowth(minSupport=(min_count - 0.5) / n_baskets)
                .fit(baskets)
                .freqItemsets
            )
        else:
            itemsets = baskets.select("items", lit(0).cast("long").alias("freq"))
        itemsets = _extend_with_overflow_tokens(
            materialize(itemsets, "itemsets"), baskets, min_count
        )
        return keep(
            _select_confident_rules(itemsets, n_urls, settings.min_confidence),
            "url-rules",
        )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame,
    default: str = ALLOW,
    url: str = "url",
) -> DataFrame:
    """``apply_site_rules``, with a ``verdict`` for every page.

    Where no site rule fits, the most confident of the ``mined_rules`` whose tokens the URL has decides, and is shown
    in ``mined_rule`` and ``confidence``. Ties go to more support, then to blocking. Other URLs get ``default``.
    """
    ruled = apply_site_rules(pages.drop("mined_rule", "confidence"), site_rules, url)
    address = get_unique_column_name(ruled, "_address")
    best = get_unique_column_name(ruled, "_best")
    open_urls = ruled.where(col("rule").isNull()).select(
        sanitize_text(url).alias(address)
    )
    probes = open_urls.withColumn("own", tokens_of(col(address))).withColumn(
        "key_token", explode_outer("own")
    )
    fitting = probes.join(_broadcast_if_small(mined_rules), "key_token").where(
        size(array_except("tokens", "own")) == 0
    )
    ranking = struct(
        "confidence", "support", "verdict", array_join("tokens", " ").alias("tokens")
    )
    matches = materialize(
        fitting.groupBy(address).agg(F.max(ranking).alias(best)), "url-matches"
    )
    decided = {
        "verdict": coalesce("verdict", col(best)["verdict"], lit(default)),
        "mined_rule": col(best)["tokens"],
        "confidence": col(best)["confidence"],
    }
    return (
        ruled.join(matches, sanitize_text(url) == col(address), "left")
        .withColumns(decided)
        .drop(address, best)
    )
