"""URL verdicts by rules and by a list of URLs, in DataFrame operations only.

The list becomes a blocked Bloom filter: each canonical URL sets a few bits within one 64-bit block,
so one lookup decides whether it may be listed. Only possible hits go on to an exact join
with the list, which removes false positives. The filter has at most ``MAX_BLOCKS`` rows
however long the list is, so it may be broadcast; a longer list lets more URLs through to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
URLS_PER_BLOCK = 4
BITS = 5            # set by each URL within its block
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKING = r"(?<=[?&])(utm_[^&=]*|fbclid|gclid|ref)(=[^&]*)?(&|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that differ in scheme, case of the host, ``www.``, tracking parameters, final slash or
    fragment; NULL for a NULL url."""
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), TRACKING, "")
    address = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(url.isNotNull(), F.concat(address, F.regexp_replace(query, "[?&]+$", "")))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits of a URL within its block; each takes six bits of a second hash."""
    second = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter's blocks that have any bit set: ``block`` and ``mask``."""
    return listed.groupBy(_block(F.col("listed_url"), blocks).alias("block")).agg(
        F.bit_or(_bits(F.col("listed_url"))).alias("mask"))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule (host, path, verdict) that fits, written as host and path, and its verdict; NULL if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule_verdict)).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A verdict on every page: that of the longest fitting rule, else ``block`` if its URL is listed, else ``allow``.

    Reads ``page_id`` and ``url`` of ``pages`` and ``url`` of ``listed``; other columns are ignored, NULL
    and repeated list entries too. A url that is NULL or has no ``://`` has an empty host and path. Repeated
    pages are judged each.
    """
    listed = (listed.select(canonical_url(F.col("url")).alias("listed_url")).where("listed_url is not null").distinct())
    blocks = min(MAX_BLOCKS, max(1, listed.count() // URLS_PER_BLOCK))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), canonical_url(F.col("url")).alias("key"))
              .select("*", rule.alias("rule"), verdict.alias("verdict")))
    ruled = judged.where("verdict is not null")
    rest = (judged.where("verdict is null").withColumn("at", _block(F.col("key"), blocks))
            .join(F.broadcast(bloom_blocks(listed, blocks)), F.col("at") == F.col("block"), "left"))
    possible = F.coalesce(F.col("mask").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")), F.lit(False))
    hits = (rest.where(possible).join(listed, F.col("key") == F.col("listed_url"), "left")
            .withColumn("verdict", F.when(F.col("listed_url").isNotNull(), "block").otherwise("allow")))
    others = rest.where(~possible).withColumn("verdict", F.lit("allow"))
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return ruled.select(columns).unionAll(hits.select(columns)).unionAll(others.select(columns))
