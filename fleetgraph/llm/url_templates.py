"""URL filter by a tree of path templates.

Under each host, paths form a tree of segments.  Segments that vary become wildcards: numbers and
long codes by their form, and children of a node that has very many, if their evidence is of one
kind.  Sibling branches whose share is statistically alike are merged, so that rare ones
share the evidence of the others.  A template is rejected when the share of blocked pages among its
labelled ones is high even after smoothing.

Rules settle the pages they fit; those pages are also the labelled evidence for the templates.  A
rule says nothing about the branches beside its own: paths that rules settle completely, paths that
they mostly block or mostly allow, and paths without any labelled page have a tree each, and a
number that a rule names is no wildcard.  Templates without labelled pages on their own host are
judged by the same template on other hosts: a section that most known hosts have blocked is blocked
on a new host too.  There each host counts once, however many pages it has.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetgraph.session import fresh_path

#: A node with more different children than this has a wildcard below it.
MOST_BRANCHES = 30
#: Levels of the tree; what lies deeper is one last segment.
DEPTH = 4
#: Labelled pages that the smoothing adds, blocked and allowed in the proportions of all hosts.
PRIOR_PAGES = 5
#: Hosts that the smoothing adds, half of them blocked, where other hosts judge a template.
PRIOR_HOSTS = 5
#: Standard errors within which two shares are alike.
ALIKE = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty for NULL or without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/en/``, whose host or a subdomain and path start fit."""
    def fits(rule: str) -> Column:
        domain, slash, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def _segments(path: Column, named: Column) -> Column:
    """The first DEPTH segments, numbers and long codes as wildcards, the rest as one segment.

    The first ``named`` characters, whole segments that a rule names, stay as they are.
    """
    varying = F.substr(path, named + 1)
    plain = F.regexp_replace(F.regexp_replace(varying, r"[0-9A-Fa-f-]{16,}", "*"), r"[0-9]+", "*")
    return F.split(F.regexp_replace(F.concat(F.substr(path, F.lit(1), named), plain), r"^/+|/+$", ""), "/+", DEPTH)


def path_templates(paths: DataFrame) -> DataFrame:
    """Template and smoothed blocked share of each distinct (host, segments).

    ``paths`` has these columns and ``pages``, ``labelled`` and ``blocked``, numbers of pages.
    ``evidence`` is the number of labelled pages behind the share or, without any on the host, of
    other hosts with labelled pages of the template.
    """
    evidence = (F.when(F.col("labelled") == 0, "none").when(F.col("labelled") == F.col("pages"), "settled")
                .when(F.col("blocked") * 2 >= F.col("labelled"), "mostly blocked").otherwise("mostly allowed"))
    # Stored, because every level of the tree reads the paths again.
    stored = fresh_path(paths.sparkSession, "url-paths")
    paths.select("host", "segments", evidence.alias("kind"), "labelled", "blocked").write.parquet(stored)
    tree = paths.sparkSession.read.parquet(stored).withColumn("template", F.array().cast("array<string>"))
    for level in range(DEPTH):
        segment = F.get("segments", F.lit(level))
        node = ["host", "kind", "template"]
        branches = (tree.filter(segment.isNotNull()).groupBy(*node)
                    .agg(F.approx_count_distinct(segment).alias("branches")))
        tree = tree.join(branches, node, "left").withColumn("template", F.when(segment.isNull(), F.col("template")).otherwise(
            F.concat("template", F.array(F.when(F.col("branches") > MOST_BRANCHES, F.lit("*")).otherwise(segment))))).drop("branches")

    leaves = tree.groupBy("host", "kind", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    parent = Window.partitionBy("host", "kind", F.size("template"), F.slice("template", 2, DEPTH))
    everywhere = leaves.agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("usual"))
    share = F.try_divide("blocked", "labelled")
    pooled = F.try_divide(F.sum("blocked").over(parent), F.sum("labelled").over(parent))
    error = F.sqrt(F.greatest(F.col("pooled") * (1 - F.col("pooled")), F.lit(0.01)) / F.col("labelled"))
    merged = (leaves.withColumn("pooled", pooled)
              .withColumn("alike", (F.col("labelled") > 0) & (F.abs(share - F.col("pooled")) <= ALIKE * error))
              .withColumn("group", F.when(F.col("alike"), F.concat(F.array(F.lit("*")), F.slice("template", 2, DEPTH)))
                          .otherwise(F.col("template"))))
    branch = Window.partitionBy("host", "kind", "group", "alike")
    judged = (merged.withColumn("of", F.sum("labelled").over(branch)).withColumn("bad", F.sum("blocked").over(branch))
              .crossJoin(F.broadcast(everywhere))
              .withColumn("purity", (F.col("bad") + PRIOR_PAGES * F.coalesce("usual", F.lit(0.0))) / (F.col("of") + PRIOR_PAGES)))
    # Wildcards alone, like a number right below the host, are no sign that two hosts' pages are alike.
    fixed = F.exists("template", lambda s: (s != "") & ~s.contains("*"))
    elsewhere = (leaves.filter((F.col("labelled") > 0) & fixed)
                 .groupBy("template", "host").agg((F.sum("blocked") * 2 > F.sum("labelled")).alias("blocks"))
                 .groupBy("template").agg(F.count("*").alias("hosts"), F.count_if("blocks").alias("blocking")))
    own = F.col("of") > 0
    judged = (judged.join(elsewhere, "template", "left")
              .withColumn("purity", F.when(own, F.col("purity")).otherwise(
                  (F.col("blocking") + PRIOR_HOSTS / 2) / (F.col("hosts") + PRIOR_HOSTS)))
              .withColumn("evidence", F.when(own, F.col("of")).otherwise(F.coalesce("hosts", F.lit(0)))))
    return tree.select("host", "kind", "segments", "template").join(
        judged.select("host", "kind", "template", "purity", "evidence"), ["host", "kind", "template"]).drop("kind")


def judge_urls(pages: DataFrame, rules: dict[str, str], least_purity: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template`` and ``verdict`` (allow or block) to pages.

    ``pages`` has ``url``; existing columns of the new names are replaced.  A rule's verdict
    stands; any other page is blocked only if its template has labelled pages, on its host or else on
    others, and their smoothed blocked share reaches ``least_purity``.  Pages without a host are
    judged like one host.
    """
    pages = pages.drop("host", "path", "rule", "template", "verdict")
    host, path = url_parts(F.col("url"))
    named = F.coalesce(*(F.when(F.col("rule") == r, F.lit(r.rfind("/") - r.find("/") + 1)) for r in rules if "/" in r), F.lit(0))
    parted = pages.withColumn("host", host).withColumn("path", path).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", _segments(F.col("path"), named))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    paths = parted.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("rule").alias("labelled"), F.count_if(by_rule == "block").alias("blocked"))
    bad = (F.col("evidence") > 0) & (F.col("purity") >= least_purity)
    return (parted.join(path_templates(paths), ["host", "segments"], "left")
            .withColumn("verdict", F.coalesce(by_rule, F.when(bad, F.lit("block")).otherwise(F.lit("allow"))))
            .drop("segments", "purity", "evidence"))
