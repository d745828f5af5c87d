"""Judge URLs by host and path rules: a sort-merge range join.

A host is keyed by its labels in reverse (``example.net`` is ``net.example.``),
so a host and all its subdomains are one interval of keys, and the intervals
of different rules are nested or apart.  Hosts and rules are sorted together
and swept in order; the rule host that began last leads to the stack of rules
still active there - itself and the rule hosts around it.  The sweep runs on
key ranges in parallel, each range taking over the last rule host before it.

Each distinct host is swept once; URLs then choose among their host's active
rules by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.operators.steps import cut
from linkloom.sources.tables import read_table

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _after_scheme(url: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")


def url_host(url: str) -> Column:
    """What follows ``://`` up to the path, query or fragment, in ASCII lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, active)``: for each distinct host under some rule, the rules for it or a domain above it."""
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        F.concat("host", "path").alias("rule"),
        "path",
        "verdict",
    )
    rule_hosts = cut(rules.groupBy(_host_key("host").alias("key")).agg(F.collect_set(rule).alias("own")))
    events = rule_hosts.select("key", F.lit(0).alias("is_host"), F.lit(None).cast("string").alias("host")).unionByName(
        hosts.select(_host_key("host").alias("key"), F.lit(1).alias("is_host"), "host")
    )
    swept = cut(events.repartitionByRange("key").withColumn("part", F.spark_partition_id()))
    began = F.when(F.col("is_host") == 0, F.col("key"))
    # rule hosts ascend, so the largest one of the ranges before is the last one that began
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = swept.groupBy("part").agg(F.max(began).alias("last")).select("part", F.max("last").over(earlier).alias("carried"))
    sweep = Window.partitionBy("part").orderBy("key", "is_host")
    met = (
        swept.withColumn("top", F.last(began, ignorenulls=True).over(sweep))
        .filter("is_host = 1")
        .join(carried, "part")
        .select("host", F.col("key").alias("host_key"), F.coalesce("top", "carried").alias("top"))
    )
    # the stack at a rule host: the rules of every rule host whose key begins its own
    labels = F.split("key", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    stacks = (
        rule_hosts.select(F.col("key").alias("top"), F.explode(above).alias("key"))
        .join(rule_hosts, "key")
        .groupBy("top")
        .agg(F.collect_list(F.struct("key", "own")).alias("stack"))
    )
    fits = F.filter("stack", lambda s: F.col("host_key").startswith(s["key"]))
    return (
        met.join(stacks, "top")
        .select("host", F.flatten(F.transform(fits, lambda s: s["own"])).alias("active"))
        .filter(F.size("active") > 0)
    )


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``; input columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule covers its host
    and all subdomains where the URL's path starts with the rule's path.  The
    longest rule (host and path together) wins, at equal length the one with
    the longer host.  A URL under no rule has a null rule and the ``default``
    verdict; so has one that is null or without ``://``.
    """
    new = ("host", "path", "rule", "verdict")
    rows = urls.select(F.struct("*").alias("row"), url_host("url").alias("host"), url_path("url").alias("path"))
    active = active_rules(rows.select("host").filter("host != ''").distinct(), rules)
    fits = F.filter("active", lambda r: F.col("path").startswith(r["path"]))
    return (
        rows.join(active, "host", "left")
        .withColumn("best", F.array_max(fits))
        .select(
            *(F.col(f"row.`{c}`") for c in urls.columns if c.lower() not in new),
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules in ``RULES``."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url"), rules)
