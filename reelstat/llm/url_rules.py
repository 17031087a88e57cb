"""Allow and block rules for web addresses, looked up by hash.

A rule is a host and a path, written ``example.com/de/``; it holds for the host
and its subdomains where the path starts with the rule's.  Every address is
expanded into its host suffixes combined with its directory prefixes, the
expressions meet the rules on a short hash prefix, and the full digest and the
exact path then confirm the match.  No deeper expressions are made than the
rules have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _directories(path: Column, depth: Column | int) -> Column:
    """The empty prefix and the prefixes of ``path`` that end in a slash, down to ``depth`` slashes."""
    parts = F.split(path, "/", -1)
    slashes = F.least(F.size(parts) - 1, F.lit(depth))
    deeper = F.transform(F.sequence(F.lit(1), slashes), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/")))
    return F.concat(F.array(F.lit("")), F.when(slashes > 0, deeper).otherwise(F.array().cast("array<string>")))


def _suffixes(host: Column, depth: int) -> Column:
    """The host and its parent domains, of at most ``depth`` labels."""
    labels = F.split(host, r"\.", -1)
    lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))
    return F.transform(lengths, lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on the address of every row of ``pages`` (``page_id``, ``url``).

    ``rules`` has ``rule`` and ``action`` (``allow`` or ``block``); rows with a
    missing value are ignored.  The longest fitting rule wins; of equally long
    ones the longer host, and ``block`` over ``allow`` for one rule given both
    ways.  Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none
    fits) and ``verdict`` (``default`` where none fits).

    A missing address, or one without ``://``, has an empty host and path and
    fits no rule.  Repeated rows get equal verdicts.
    """
    known = rules.where("rule is not null and action is not null").select(
        "rule", "action", F.lower(F.substring_index("rule", "/", 1)).alias("rule_host"), F.regexp_extract("rule", "^[^/]*(.*)$", 1).alias("rule_path")
    )
    directory = F.regexp_extract("rule_path", "^(.*/)?", 1)
    known = known.select("*", F.concat("rule_host", directory).alias("expression"))
    labels, slashes = known.agg(
        F.max(F.size(F.split("rule_host", r"\.", -1))), F.max(F.length("rule_path") - F.length(F.replace("rule_path", F.lit("/"), F.lit(""))))
    ).first()
    digest = F.sha2("expression", 256)
    known = known.select("*", F.substring(digest, 1, HASH_PREFIX).alias("prefix"), digest.alias("rule_digest")).drop("expression")

    addresses = pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    directories = _directories(F.col("path"), slashes or 0)
    expressions = F.flatten(F.transform(_suffixes(F.col("host"), labels or 1), lambda h: F.transform(directories, lambda p: F.concat(h, p))))
    hashed = (
        addresses.where("host != ''")
        .select("url", "path", F.explode(expressions).alias("expression"))
        .select("url", "path", digest.alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))
    )
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("action"), F.col("rule"))
    found = (
        hashed.join(known, "prefix")
        .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("url")
        .agg(F.max(order).alias("best"))
        .select(F.col("url").alias("matched"), "best.rule", "best.action")
    )
    return pages.select("page_id", "url").join(found, F.col("url") == F.col("matched"), "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("action", F.lit(default)).alias("verdict"),
    )
