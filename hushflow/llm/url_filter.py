"""Filter pages by URL: curated rules first, then a learned tree of path templates.

Each host has a tree of path segments.  Level by level, segments that say
nothing of their own, such as article numbers, become the wildcard ``*``, and
so do branches whose labelled pages are statistically like their siblings'.
Only branches that differ stay apart, at any depth.  A template is blocked when the smoothed
share of good pages among its labelled ones is too small.

The tree grows from the labelled pages alone.  All pages then find their
templates in one pass, with a join only for the levels that have branches.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hushflow.plans.staging import written

#: Host and path prefix with the verdict for the pages below; the longest rule that fits wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Path segments that each have a place in a template; what follows is one wildcard, but for branches that differ.
DEPTH = 4
#: Labelled pages that a branch needs to be told from its siblings, and standard errors between them.
MIN_LABELLED, APART = 20, 3.0
#: Weight of the host's share of good pages, in pages, in a template's; and of the whole crawl's in a host's.
PRIOR = 10.0
#: Templates with a smaller share of good pages are blocked.
MIN_PURITY = 0.5

_ADDRESS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), _ADDRESS, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict (null for none)."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


@dataclass(frozen=True)
class Tree:
    """For every level the branches that stay apart (host, template, segment, own), or None without any."""

    levels: list[DataFrame | None]
    depth: int


def _roots(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"template": F.lit(""), "stem": F.lit(""), "stem_size": F.lit(0), "parts": F.split(F.regexp_replace("path", "^/", ""), "/")})


def _descend(rows: DataFrame, level: int, depth: int, apart: DataFrame | None) -> DataFrame:
    """Lengthen each template by the segment at ``level``; the stem ends at the last one with a place of its own."""
    rows = rows.withColumn("segment", F.try_element_at("parts", F.lit(level + 1)))
    rows = rows.withColumn("own", F.lit(None).cast("string")) if apart is None else rows.join(apart, ["host", "template", "segment"], "left")
    rows = rows.withColumn("template", F.when(F.col("segment").isNull(), F.col("template"))
                           .otherwise(F.concat("template", F.lit("/"), F.coalesce("own", F.lit("*")))))
    placed = F.col("segment").isNotNull() & (F.lit(level < depth) | F.col("own").isNotNull())
    return rows.withColumns({"stem": F.when(placed, F.col("template")).otherwise(F.col("stem")),
                             "stem_size": F.when(placed, level + 1).otherwise(F.col("stem_size"))}).drop("own", "segment")


def grow_tree(labelled: DataFrame, depth: int = DEPTH) -> Tree:
    """The template tree of labelled pages (host, path, good), where ``good`` is 1 or 0."""
    levels: list[DataFrame | None] = []
    rows = _roots(labelled)
    for level in count():
        if level >= depth:
            # A branch and its siblings need more than MIN_LABELLED pages that go on.
            further = rows.where(F.size("parts") > level).groupBy("host", "template").agg(F.count("*").alias("n"))
            if further.where(F.col("n") > MIN_LABELLED).isEmpty():
                return Tree(levels, depth)
            rows = written(rows, "paths")
        branches = (rows.withColumn("segment", F.try_element_at("parts", F.lit(level + 1))).where("segment IS NOT NULL")
                    .groupBy("host", "template", "segment").agg(F.sum("good").alias("good"), F.count("*").alias("n")))
        sums = branches.groupBy("host", "template").agg(F.sum("good").alias("all_good"), F.sum("n").alias("all_n"))
        rest_n, rest_good = F.col("all_n") - F.col("n"), F.col("all_good") - F.col("good")
        share = F.col("all_good") / F.col("all_n")
        error = F.sqrt(share * (1 - share) * (1 / F.col("n") + 1 / rest_n))
        differs = F.abs(F.col("good") / F.col("n") - rest_good / rest_n) > APART * error
        apart = written(branches.where(F.col("n") >= MIN_LABELLED).join(sums, ["host", "template"])
                        .where((rest_n > 0) & differs).select("host", "template", "segment", F.col("segment").alias("own")), "branches")
        levels.append(None if apart.isEmpty() else apart)
        rows = _descend(rows, level, depth, levels[-1])


def add_templates(urls: DataFrame, tree: Tree) -> DataFrame:
    """Add each page's ``template`` to (host, path, ...)."""
    rows = _roots(urls)
    for level, apart in enumerate(tree.levels):
        rows = _descend(rows, level, tree.depth, apart)
    more = F.size("parts") > F.col("stem_size")
    return rows.withColumn("template", F.when(more, F.concat("stem", F.lit("/**"))).otherwise(F.col("stem"))).drop("stem", "stem_size", "parts")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) for each row of ``pages``.

    ``labels`` holds (page_id, good) for some pages; a page with labels that
    disagree is not good.  A null url, or one without ``://``, has an empty host
    and path and is judged with others like it.  Without any labels every page
    outside the rules is allowed.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = labels.where("good IS NOT NULL").groupBy("page_id").agg(F.min(F.col("good").cast("int")).alias("good"))
    labelled = written(urls.join(known, "page_id").select("host", "path", "good"), "labelled-urls")
    tree = grow_tree(labelled)
    nodes = written(add_templates(labelled, tree).groupBy("host", "template").agg(F.sum("good").alias("good"), F.count("*").alias("n")), "templates")
    hosts = nodes.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    overall = nodes.agg(F.coalesce(F.try_divide(F.sum("good"), F.sum("n")), F.lit(1.0))).first()[0]
    of_host = (F.col("host_good") + PRIOR * overall) / (F.col("host_n") + PRIOR)
    purity = nodes.join(hosts, "host").select("host", "template", ((F.col("good") + PRIOR * of_host) / (F.col("n") + PRIOR)).alias("purity"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.coalesce("purity", F.lit(overall)) < MIN_PURITY, "block").otherwise("allow")
    return (add_templates(urls, tree).join(purity, ["host", "template"], "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "template", "purity"))


def page_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict by its URL.

    The last number in a page's path is the id of the document taken from it,
    whose quality label tells whether the page is good.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    number = F.regexp_extract(path_of(F.col("url")), "/([0-9]{1,18})[^/0-9]*/?$", 1).try_cast("long")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    labels = pages.select("page_id", number.alias("doc_id")).join(labels.where("good IS NOT NULL"), "doc_id").select("page_id", "good")
    return judge_urls(pages, labels)
