"""Allow and block lists for web addresses, matched by host suffix and path prefix.

Every address is expanded into the expressions that a rule for it could have: each
suffix of its host at a dot, with each prefix of its path that ends at a slash. Rules
and expressions meet in an equi-join on the first bytes of their digests; full digests
and the rest of the rule's path then confirm each hit. The longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bruisewatch.llm.frames import lower_ascii

#: Hex digits of a digest that the join compares: 32 bits.
PREFIX_DIGITS = 8

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The lower-cased host of an address; empty without ``://`` or address."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path of an address, without query and fragment; empty without ``://`` or address."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _host_suffixes(host: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def _path_prefixes(path: Column) -> Column:
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda k: F.when(k == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/"))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",),
               default: str = "allow") -> DataFrame:
    """The rule and verdict for each row's address: ``keep``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule holds for its host and all
    subdomains where the address's path starts with the rule's. The longest rule wins;
    of equally long ones the one with the longer host, then ``block``. Rows that no rule
    fits, null addresses among them, get a null rule and ``default``. Repeated rows stay.
    Rules with a null in any column are left out.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    anchor = F.regexp_extract("rule_path", "(?s)^(.*/)", 1)  # a path that ends within a part is found by what stands before it
    rules = rules.withColumn("rule_digest", F.sha2(F.concat("rule_host", anchor), 256)).withColumn(
        "short", F.substring("rule_digest", 1, PREFIX_DIGITS))

    expressions = (
        pages.select(F.col(url).alias("address")).dropna().distinct()
        .select("address", path_of(F.col("address")).alias("full_path"),
                F.explode(_host_suffixes(host_of(F.col("address")))).alias("suffix"))
        .select("address", "full_path", "suffix", F.explode(_path_prefixes(F.col("full_path"))).alias("prefix"))
        .select("address", "full_path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict") == "block", rule.alias("rule"),
                    F.col("rule_verdict").alias("verdict"))
    judged = (expressions.join(rules, "short")
              .where((F.col("digest") == F.col("rule_digest")) & F.startswith("full_path", F.col("rule_path")))
              .groupBy("address").agg(F.max(rank).alias("best")))
    return (pages.select(*keep, F.col(url).alias("address")).join(judged, "address", "left")
            .select(*keep, host_of(F.col("address")).alias("host"), path_of(F.col("address")).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
