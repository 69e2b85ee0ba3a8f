"""URL filtering by rules and by trust that spreads over links between hosts.

Rules on hosts and paths decide first. All other pages follow their host: personalised PageRank spreads
trust from the hosts of allowed pages along links, and distrust from the hosts of blocked pages against
them, since who links to a bad host is suspect. A host with clearly more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tables import stored
from tillstream.sources.lake import read_table

#: (verdict, host and path); the longest that fits a url decides.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
DAMPING = 0.85
ITERATIONS = 12
#: Iterations planned together before their result is written.
TOGETHER = 4
#: Excess of distrust over trust at which a host is blocked; the mean host has a score of 1.
MAX_DISTRUST = 0.25

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host between the first ``://`` and the path, query or fragment, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path after the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct ``length, rule, verdict``; null if none does."""
    fitting = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def host_links(pages: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` between different hosts: hyperlinks, and each host with its parent domain."""
    # the link target's host is cut out in the pattern, so that relative links give no rows
    found = F.regexp_extract_all(F.col("html").cast("string"), F.lit(r"(?i)href\s*=\s*[\"']?\s*[a-z][a-z0-9+.-]*(://[^/?#\"'\s>]+)"), 1)
    linked = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(found)).alias("to")).select("src", host_of(F.col("to")).alias("dst"))
    hosts = pages.select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = hosts.select(F.col("host").alias("src"), parent.alias("dst"))
    return linked.union(family).union(family.select("dst", "src")).filter("src != dst and src != '' and dst != ''").distinct()


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host in ``links`` or ``seeds`` (``host``, ``allowed``, ``blocked`` pages).

    Scores are personalised PageRank values times the number of hosts. Distrust runs against the links.
    """
    out = links.groupBy("src").agg((1 / F.count("*")).alias("trusts"))
    back = links.groupBy("dst").agg((1 / F.count("*")).alias("distrusts"))
    forward = links.join(out, "src").select(F.col("src").alias("host"), F.col("dst").alias("to"), "trusts", F.lit(0.0).alias("distrusts"))
    backward = links.join(back, "dst").select(F.col("dst").alias("host"), F.col("src").alias("to"), F.lit(0.0).alias("trusts"), "distrusts")
    flows = stored(forward.union(backward), "host-trust")
    every = seeds.select("host", "allowed", "blocked").union(links.select("src", F.lit(0), F.lit(0))).union(links.select("dst", F.lit(0), F.lit(0)))
    every = stored(every.groupBy("host").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")), "host-trust")
    hosts, allowed, blocked = every.agg(F.count("*"), F.sum("allowed"), F.sum("blocked")).first()
    share = lambda column, total: F.col(column) * (hosts / total if total else 0.0)
    base = every.select("host", share("allowed", allowed).alias("trust"), share("blocked", blocked).alias("distrust"))
    home = base.select("host", (F.col("trust") * (1 - DAMPING)).alias("trust"), (F.col("distrust") * (1 - DAMPING)).alias("distrust"))
    scores = base
    for done in range(1, ITERATIONS + 1):
        passed = scores.join(flows, "host").select(
            F.col("to").alias("host"), (DAMPING * F.col("trust") * F.col("trusts")).alias("trust"),
            (DAMPING * F.col("distrust") * F.col("distrusts")).alias("distrust"))
        scores = home.union(passed).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if done % TOGETHER == 0:
            scores = stored(scores, "host-trust")
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Allow or block every page by its url.

    Returns one row per row of ``pages`` (``page_id``, ``url``, ``html``): ``host``, ``path``, the ``rule`` that
    decided (else null), ``verdict``, and the host's ``trust`` and ``distrust``. A url that is null or has no
    ``://`` has an empty host and path, fits no rule and is allowed, as is a host without links to judged
    ones. Null ``html`` has no links; repeated pages count as often as they occur.
    """
    url = F.col("url").cast("string")
    pages = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html")
    judged = pages.drop("html").withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    judged = stored(judged.select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("by_rule")), "host-trust")
    seeds = judged.filter("host != ''").groupBy("host").agg(F.count_if(F.col("by_rule") == "allow").alias("allowed"), F.count_if(F.col("by_rule") == "block").alias("blocked"))
    scores = host_scores(stored(host_links(pages), "host-trust"), stored(seeds, "host-trust"))
    by_host = F.when(F.col("distrust") - F.col("trust") > MAX_DISTRUST, "block").otherwise("allow")
    return judged.join(scores, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of all ``pages``."""
    return judge_urls(read_table(spark, root, "pages"))
