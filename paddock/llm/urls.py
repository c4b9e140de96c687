"""Block and allow rules for URLs, matched by a sorted sweep over key intervals.

A rule such as ``example.com/de/`` holds for that host, its subdomains and every
path that starts with its path; the longest fitting rule wins. Hosts are turned
round (``com.example``) and joined with the path, so all URLs under a rule lie in
one interval of the sorted keys: those that start with the rule's key. One sweep in
key order then meets each rule before the URLs it covers. Carrying the last rule
with the rules it is nested in is enough: any other rule's interval has ended.

Each domain that has rules is swept by itself, so a URL meets only the rules of its own
host and of the domains above it. A domain with many URLs is dealt out to several sweeps,
each with a copy of that domain's rules; no other rules are copied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Rule text -> verdict, as a filter list would state them.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
DEFAULT = "allow"

#: A sweep over one domain gets about so many URLs.
URLS_PER_SWEEP = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Between host and path in a key: sorts before all that a host can hold.
_END = "\x01"


def parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of its ``url``; both empty if there is no ``://``.

    The host keeps a port or user name; only A-Z are lower-cased. The path ends at ``?`` or ``#``.
    """
    rest = "regexp_replace(substring(url, locate('://', url) + 3), '(?s)[?#].*', '')"
    pages = pages.drop("host", "path").withColumn(
        "_rest", F.expr(f"CASE WHEN locate('://', url) > 0 THEN {rest} ELSE '' END"))
    return (
        pages.withColumn("host", F.translate(F.expr("substring_index(_rest, '/', 1)"), _UPPER, _LOWER))
        .withColumn("path", F.expr("substring(_rest, length(host) + 1)"))
        .drop("_rest")
    )


def rule_table(spark, rules: dict[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Rules as a table with ``rule`` and ``verdict``; large lists can be read from files instead."""
    rows = list(rules.items() if isinstance(rules, dict) else rules)
    return spark.createDataFrame(rows, "rule string, verdict string")


def _turned(host: str) -> str:
    return f"array_join(reverse(split({host}, '[.]')), '.')"


def nested(rules: DataFrame) -> DataFrame:
    """Per rule its ``key`` and ``stack``: the rules whose interval holds it, itself last.

    Of rules stated twice, the lower verdict in the alphabet counts (``allow`` before ``block``).
    """
    keyed = (
        rules.filter("rule IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("verdict"))
        .withColumn("_host", F.lower(F.substring_index("rule", "/", 1)))
        .withColumn("_path", F.expr("substring(rule, length(_host) + 1)"))
        .withColumn("key", F.expr(f"concat({_turned('_host')}, '{_END}', _path)"))
        .select("key", F.struct(F.length("key").alias("n"), "key", "rule", "verdict").alias("own"))
    )
    # a rule is nested in those that equal one of its key's beginnings within the path
    starts = keyed.withColumn("_start", F.explode(F.expr(
        f"transform(sequence(locate('{_END}', key), length(key)), i -> substring(key, 1, i))")))
    outer = keyed.select(F.col("key").alias("_start"), F.col("own").alias("_outer"))
    return starts.join(outer, "_start").groupBy("key").agg(F.sort_array(F.collect_list("_outer")).alias("stack"))


def judged(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule`` and ``verdict`` for each distinct ``host`` and ``path`` of ``urls`` that a rule fits."""
    starts = nested(rules).withColumn("_domain", F.substring_index("key", _END, 1))
    # a host answers to its own rules and to those of every domain above it
    probes = (
        urls.select("host", "path").distinct()
        .withColumn("_labels", F.expr("reverse(split(host, '[.]'))"))
        .withColumn("_depth", F.expr("explode(sequence(1, size(_labels)))"))
        .selectExpr("array_join(slice(_labels, 1, _depth), '.') AS _domain", "host", "path")
        .join(starts.select("_domain").distinct(), "_domain", "left_semi")
    )
    sweeps = probes.groupBy("_domain").agg(F.ceil(F.count("*") / URLS_PER_SWEEP).cast("int").alias("_sweeps"))
    dealt = probes.join(sweeps, "_domain").selectExpr(
        "_domain", "CAST(pmod(xxhash64(host, path), _sweeps) AS INT) AS _sweep", f"concat(_domain, '{_END}', path) AS key", "host", "path")
    copies = starts.join(sweeps, "_domain").selectExpr("_domain", "explode(sequence(0, _sweeps - 1)) AS _sweep", "key", "stack")
    in_order = Window.partitionBy("_domain", "_sweep").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = copies.unionByName(dealt, allowMissingColumns=True).withColumn("_open", F.last("stack", ignorenulls=True).over(in_order))
    fitting = F.expr("try_element_at(filter(_open, r -> startswith(key, r.key)), -1)")
    return (
        swept.filter("host IS NOT NULL").withColumn("_rule", F.when(F.size("_open") > 0, fitting)).filter("_rule IS NOT NULL")
        .groupBy("host", "path").agg(F.max(F.struct(F.length("_rule.rule").alias("n"), "_rule.rule", "_rule.verdict")).alias("_best"))
        .select("host", "path", "_best.rule", "_best.verdict")
    )


def filtered(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Without a fitting rule, ``rule`` is null and ``verdict`` is ``default``.
    """
    pages = parts(pages.select("page_id", "url"))
    return pages.join(judged(pages, rules), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
