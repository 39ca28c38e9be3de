"""URL filtering by host and path rules.

Every URL is expanded into its host suffixes and path prefixes, the expanded
expressions meet the rules in an equi-join on a short hash prefix, the full
digests are confirmed, and the longest rule that fits decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Verdict of the longest fitting rule for every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).  A
    rule fits its host and all subdomains when the URL's path starts with the
    rule's path.  The longest ``host || path`` wins, then the longest host, then
    ``block``.  Returns ``key, host, path, rule, verdict``, one row per page row;
    a page without a fitting rule gets a null rule and ``default``.  Null URLs
    and URLs without ``://`` have an empty host and path.  Repeated pages keep
    their rows; an empty table gives an empty result.

    Equal (host, path) pairs are judged once, so a host that holds a large share
    of all pages costs no more than its distinct paths.
    """
    rules = (rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                          F.length("path").alias("path_length"), F.size(F.split("host", r"\.")).alias("labels"),
                          "verdict")
             .withColumn("digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    shape = rules.agg(F.max("labels").alias("labels"), F.collect_set("path_length").alias("lengths")).first()
    labels, lengths = shape["labels"] or 0, sorted(shape["lengths"])

    pages = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    targets = pages.select("host", "path").distinct()
    name = F.split("host", r"\.")
    suffixes = F.filter(F.transform(F.sequence(F.lit(1), F.lit(max(1, labels))),
                                    lambda n: F.when(n <= F.size(name), F.array_join(F.slice(name, -n, n), "."))),
                        lambda s: s.isNotNull())
    prefixes = F.filter(F.transform(F.array(*map(F.lit, lengths or [0])),
                                    lambda n: F.when(n <= F.length("path"), F.substring("path", F.lit(1), n))),
                        lambda p: p.isNotNull())
    probes = (targets.withColumn("suffix", F.explode(suffixes)).withColumn("start", F.explode(prefixes))
              .select("host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("probe"))
              .withColumn("prefix", F.substring("probe", 1, PREFIX_DIGITS)))
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    decided = (probes.join(rules, "prefix").where("probe = digest")
               .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best")))
    return (pages.join(decided, ["host", "path"], "left")
            .select(key, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
