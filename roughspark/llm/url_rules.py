"""URL filtering: given site rules first, then association rules mined from labels.

Each URL is read as a set of tokens: scheme, host labels, and words of its path
and query, with numbers as one token.  FP-growth finds the token combinations
that are frequent among labelled URLs; those that mostly lead to bad pages
become blocking rules.  A URL is blocked if it has all tokens of a rule.  Rules
are found by an index: each is stored under one of its tokens, its rarest, so
a URL only meets rules that it shares that token with.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughspark.session import reliable_checkpoint

BAD = "label=bad"
# Rules that are sent to every executor at most.
MOST_BROADCAST = 100_000


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    A rule such as ``example.org/news/`` fits the host, its subdomains, and
    paths that start with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def tokens_of(url: Column) -> Column:
    """The URL's different tokens; none for null."""
    scheme = F.array(F.concat(F.lit("scheme="), F.lower(F.regexp_extract(url, "^([^:/]*)://", 1))))
    host = F.transform(F.split(host_of(url), r"\."), lambda x: F.concat(F.lit("host="), x))
    rest = F.regexp_replace(F.regexp_extract(url, r"(?s)://[^/?#]*(.*)$", 1), r"\d+", "0")
    words = F.transform(F.array_remove(F.split(rest, r"[^\w-]+"), ""), lambda x: F.concat(F.lit("word="), F.lower(x)))
    return F.coalesce(F.array_distinct(F.concat(scheme, host, words)), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, least: int = 5, confidence: float = 0.6, chance: float = 0.05) -> DataFrame:
    """``(tokens, confidence, lift)`` of blocking rules from ``labelled(url, bad)``; all rows are used.

    At least ``least`` bad pages have all tokens of a rule, and at least
    ``confidence`` of the pages that have them are bad.  That share must also
    be too high for chance: were addresses unrelated to labels, at most
    ``chance`` rules would be expected among all token combinations with
    ``least`` bad pages.  None of this depends on the size of the table.
    Rules that contain a shorter rule are left out.  Rows with a null url or
    label teach nothing.
    """
    rows = labelled.where("url is not null and bad is not null")
    items = F.when(F.col("bad"), F.array_append(tokens_of(F.col("url")), BAD)).otherwise(tokens_of(F.col("url")))
    baskets = reliable_checkpoint(rows.select(items.alias("items")))
    total, bad = baskets.agg(F.count("*"), F.count_if(F.array_contains("items", BAD))).first()
    # Half a page less, so that rounding never asks for one page more.
    support = min(1.0, (least - 0.5) / max(1, total))
    sets = reliable_checkpoint(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets)
    having = sets.select(F.array_sort("items").alias("tokens"), F.col("freq").alias("n"))
    with_bad = sets.where(F.array_contains("items", BAD) & (F.size("items") > 1))
    with_bad = with_bad.select(F.array_sort(F.array_remove("items", BAD)).alias("tokens"), F.col("freq").alias("k"))
    tried, base = max(1, with_bad.count()), bad / max(1, total)
    share = F.col("k") / F.col("n")
    found = with_bad.join(having, "tokens").where((F.col("k") >= least) & (share >= confidence) & (share > base))
    sure = _log_chance(F.col("k"), F.col("n"), base) <= math.log(chance / tried)
    blocking = reliable_checkpoint(found.where(sure).select("tokens", share.alias("confidence"), (share / base if bad else share).alias("lift")))
    inner = blocking.select(F.col("tokens").alias("inner"), F.explode("tokens").alias("t"))
    outer = blocking.select("tokens", F.explode("tokens").alias("t"))
    longer = outer.join(inner, "t").where("size(inner) < size(tokens) and size(array_except(inner, tokens)) = 0")
    return blocking.join(longer.select("tokens").distinct(), "tokens", "left_anti")


def _log_chance(k: Column, n: Column, base: float) -> Column:
    """Upper bound (Chernoff's) of the logarithm of the chance that ``k`` or more of ``n`` pages are bad; ``k / n`` is above ``base``."""
    if not 0 < base < 1:
        return F.lit(0.0)
    good = n - k
    return -(k * F.log(k / n / base) + F.when(good > 0, good * F.log(F.greatest(good, F.lit(1)) / n / (1 - base))).otherwise(0.0))


def judge(pages: DataFrame, mined: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``blocked_by`` to ``pages(url, ...)``.

    The site rule decides where one fits.  Elsewhere a URL is blocked if it has
    all tokens of a mined rule, and ``blocked_by`` names the most confident.
    Columns of the added names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "blocked_by")
    common = mined.select(F.explode("tokens").alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    keyed = mined.select("tokens", "confidence", F.explode("tokens").alias("key")).join(common, "key")
    index = keyed.groupBy("tokens", "confidence").agg(F.min_by("key", F.struct("n", "key")).alias("key"))
    index = reliable_checkpoint(index)
    if index.count() <= MOST_BROADCAST:
        index = F.broadcast(index)
    urls = pages.where("url is not null").select("url").distinct().withColumn("have", tokens_of(F.col("url")))
    met = urls.withColumn("key", F.explode("have")).join(index, "key").where("size(array_except(tokens, have)) = 0")
    best = F.max_by(F.array_join("tokens", " "), F.struct("confidence", F.array_join("tokens", " ")))
    hits = met.groupBy("url").agg(best.alias("blocked_by"))
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule, verdict = site_rule(F.col("host"), F.col("path"), rules)
    judged = pages.join(hits, "url", "left").withColumns({"host": host, "path": path})
    own = F.when(F.col("blocked_by").isNull(), "allow").otherwise("block")
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(verdict, own)})
