"""Credentials in texts, told apart from widely copied examples by who holds them.

A value that many owners publish is an example from some manual; one that only
its owner publishes looks live.  Candidates are found with regular expressions,
their hashes counted over distinct repositories and owners of the whole corpus,
and each span marked accordingly.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import materialize

# Kinds in reporting order.  The value of an assignment is its second group.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{32,}",
}
BASE_KINDS = 3
MIN_ASSIGNED = 6
REDACTED = "[SECRET]"


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` in order, each with the number of characters between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.array().cast("array<struct<gap:int,match:string>>")
    paired = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.when(F.size(found) > 0, paired).otherwise(empty)


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 2, max_repositories: int = 50) -> DataFrame:
    """Secret spans of every row of ``docs`` (``doc_id``, ``text``, owner and repository columns).

    Returns ``doc_id``, ``text_id`` (a hash of the text) and ``spans``, an
    array ordered by start and kind of ``start``, ``order`` (of the kind),
    ``end``, ``kind``, ``live``, and how many ``owners`` and ``repositories``
    publish the value.  Positions count code points; ends are
    exclusive.  Kinds: ``assign`` (a named password, token or key with a value
    of six characters or more), ``access`` (access key ids), ``hex`` (24 or
    more hexadecimal digits) and ``opaque`` (32 or more characters of mixed
    case and digits, reported only where live and outside the other spans).

    ``live`` is false when more than ``max_owners`` distinct owners or
    ``max_repositories`` distinct repositories publish the value: a widely copied
    example, even if one owner holds all copies.  A missing text is empty and has no spans; missing owners count as
    one owner; repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    missing = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    kinds = [F.struct(F.lit(i).alias("order"), F.lit(k).alias("kind"), _matches(F.col("t"), p).alias("found")) for i, (k, p) in enumerate(PATTERNS.items())]
    # Written once: row_id stays fixed, and the texts are scanned a single time.
    scanned = materialize(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), missing(owner).alias("owner"), missing(repository).alias("repository"), text.alias("t")
        ).select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", "owner", "repository", F.xxhash64("t").alias("text_id"),
            F.filter(F.array(*kinds), lambda k: F.size(k["found"]) > 0).alias("kinds"),
        ),
        "secret_scan",
    )
    order = Window.partitionBy("row_id", "order").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    value = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match"))
    passes = F.when(F.col("kind") == "assign", F.length("value") >= MIN_ASSIGNED).when(
        F.col("kind") == "opaque", F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    ).otherwise(True)
    candidates = materialize(
        scanned.select("row_id", "owner", "repository", F.explode("kinds").alias("k"))
        .select("row_id", "owner", "repository", "k.order", "k.kind", F.posexplode("k.found").alias("i", "f"))
        .select("*", F.col("f.match").alias("match"), F.sum(F.col("f.gap") + F.length("f.match")).over(order).alias("end"))
        .withColumn("value", value)
        .where(passes)
        .select("row_id", "owner", "repository", "order", "kind", (F.col("end") - F.length("match")).alias("start"), "end", F.sha2("value", 256).alias("value_hash")),
        "secret_candidates",
    )
    ownership = (
        candidates.groupBy("value_hash", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    ownership = materialize(ownership, "secret_owners")
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    span = F.struct("start", "order", "end", "kind", live.alias("live"), "owners", "repositories")
    spans = candidates.join(ownership, "value_hash").groupBy("row_id").agg(F.sort_array(F.collect_list(span)).alias("all"))
    base = F.filter("all", lambda s: s["order"] < BASE_KINDS)
    apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    kept = F.filter("all", lambda s: (s["order"] < BASE_KINDS) | (s["live"] & apart(s)))
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string,live:boolean,owners:bigint,repositories:bigint>>")
    return scanned.join(spans, "row_id", "left").select("doc_id", "text_id", F.coalesce(kept, none).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per kind and the listed spans of ``find_secrets`` rows."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["order"] < BASE_KINDS)
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"), live.alias("n_live"),
    )


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``[SECRET]``; all rows and columns stay.

    ``n_chars``, where there is one, follows the new text.
    """
    found = find_secrets(docs, **options).where(F.exists("spans", lambda s: s["live"]))
    # Overlapping spans become one: a span opens a run when it starts at or after every earlier end.
    order = Window.partitionBy("doc_id", "text_id").orderBy("start", "end")
    live = found.distinct().select("doc_id", "text_id", F.explode("spans").alias("s")).where("s.live").select("doc_id", "text_id", "s.start", "s.end")
    opens = F.col("start") >= F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = live.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = runs.groupBy("doc_id", "text_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    cuts = cuts.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = materialize(cuts.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"), F.col("text_id").alias("text_key"), "cuts"), "secret_cuts")

    text_key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"), text_key)
    rows = rows.join(cuts, ["id_key", "text_key"], "left")
    size = F.size("cuts")
    first = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("cuts", i - 1)["end"]).cast("int")
    last = lambda i: F.when(i == size, F.length("row.text")).otherwise(F.get("cuts", i)["start"]).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), size), lambda i: F.substring(F.col("row.text"), first(i) + 1, last(i) - first(i)))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(pieces, REDACTED))
    columns = []
    for c in docs.columns:
        value = F.col("row").getField(c)
        if c == "text":
            value = text
        elif c == "n_chars":
            value = F.when(F.col("cuts").isNull(), value).otherwise(F.length(text)).cast(docs.schema[c].dataType)
        columns.append(value.alias(c))
    return rows.select(*columns)
