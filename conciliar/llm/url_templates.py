"""Judge pages by their urls: host and path rules first, then a tree of path templates.

Per host, path segments that vary (numbers, and values too rare to be a section
of the site) become the wildcard ``*``.  The templates form a tree.  Labelled urls
are counted at every node; walking down from the host, a branch whose share of
bad labels does not differ significantly from where the walk stands is merged
with it.  A template is rejected when the smoothed share at the end of its walk
reaches the threshold.

A url that is null or has no ``://`` has an empty host and path and is judged like
any other.  Repeated rows get equal verdicts.  Segments beyond ``MAX_DEPTH`` share
one final wildcard.  Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 8
LEAST_PAGES = 3
LEAST_SHARE = 0.01
SMOOTHING = 4.0
SIGNIFICANT = 1.96
REJECT_FROM = 0.6

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_VARIABLE = r"^(?:[0-9]+(?:\.[a-z]{2,5})?|[0-9a-f-]{12,})$"


def host_and_path(url: Column) -> tuple[Column, Column]:
    host = F.translate(F.regexp_extract(url, _PARTS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, rule_verdict) for urls that a rule fits; the longest rule wins.

    ``rules`` has (host, path, verdict).  A rule fits its host and all subdomains
    when the url's path starts with the rule's.
    """
    labels = F.split("host", r"\.")
    deepest = rules.agg(F.coalesce(F.max(F.size(labels)), F.lit(0))).first()[0]
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    named = rules.select(F.col("host").alias("tail"), F.col("path").alias("start"), "verdict",
                         F.concat("host", "path").alias("rule"))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    return (urls.select("host", "path", F.explode(tails).alias("tail")).join(named, "tail")
            .where(F.col("path").startswith(F.col("start"))).groupBy("host", "path").agg(best)
            .select("host", "path", "best.rule", F.col("best.verdict").alias("rule_verdict")))


def template_purity(urls: DataFrame) -> DataFrame:
    """(host, path, template, bad_share) for distinct urls (host, path, n, labelled, bad).

    ``n`` counts pages, ``labelled`` those with a label, ``bad`` those labelled bad.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    cut = urls.withColumn("segments", F.slice(segments, 1, MAX_DEPTH)).withColumn("deeper", F.size(segments) > MAX_DEPTH)
    placed = cut.select("host", "path", "n", F.posexplode("segments").alias("place", "segment"))
    seen = placed.groupBy("host", "place", "segment").agg(F.sum("n").alias("pages"))
    totals = seen.groupBy("host", "place").agg(F.sum("pages").alias("all"))
    fixed = (seen.join(totals, ["host", "place"])
             .where((F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= F.col("all") * LEAST_SHARE)
                    & ~F.col("segment").rlike(_VARIABLE))
             .select("host", "place", "segment", F.lit(True).alias("fixed")))
    named = F.when(F.col("fixed"), F.col("segment")).otherwise("*")
    steps = (placed.join(fixed, ["host", "place", "segment"], "left").groupBy("host", "path")
             .agg(F.array_sort(F.collect_list(F.struct("place", named.alias("name")))).alias("steps")))
    names = F.concat(F.coalesce(F.col("steps.name"), F.array().cast("array<string>")),
                     F.when(F.col("deeper"), F.array(F.lit("**"))).otherwise(F.array().cast("array<string>")))
    shaped = cut.join(steps, ["host", "path"], "left").select("host", "path", "n", "labelled", "bad", names.alias("names"))

    templates = shaped.groupBy("host", "names").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    nodes = templates.select("host", "names", "labelled", "bad",
                             F.explode(F.sequence(F.lit(0), F.size("names"))).alias("depth"))
    nodes = nodes.withColumn("node", F.slice("names", F.lit(1), F.col("depth")))
    counts = nodes.groupBy("host", "node").agg(F.sum("labelled").alias("of"), F.sum("bad").alias("bad_of"))
    everywhere = templates.agg(((F.coalesce(F.sum("bad"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 2))
                               .alias("share")).first()[0]
    walked = (nodes.select("host", "names", "depth", "node").join(counts, ["host", "node"])
              .groupBy("host", "names")
              .agg(F.array_sort(F.collect_list(F.struct("depth", "of", "bad_of"))).alias("walk")))
    smooth = lambda bad, n, prior: (bad + F.lit(SMOOTHING) * prior) / (n + F.lit(SMOOTHING))

    def step(share: Column, node: Column) -> Column:
        spread = F.sqrt(share * (1 - share) / F.greatest(node["of"], F.lit(1)))
        differs = (node["of"] > 0) & (F.abs(node["bad_of"] / F.greatest(node["of"], F.lit(1)) - share) >= SIGNIFICANT * spread)
        return F.when((node["depth"] == 0) | differs, smooth(node["bad_of"], node["of"], share)).otherwise(share)

    judged = walked.select("host", "names", F.aggregate("walk", F.lit(float(everywhere)), step).alias("bad_share"))
    return (shaped.join(judged, ["host", "names"])
            .select("host", "path", F.concat(F.lit("/"), F.array_join("names", "/")).alias("template"), "bad_share"))


def judge_urls(pages: DataFrame, rules: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, bad_share), one row per row of ``pages`` (page_id, url).

    Urls that a rule decides are the labelled examples for the template tree.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = split.groupBy("host", "path").agg(F.count("*").alias("n"))
    ruled = urls.join(match_rules(urls, rules), ["host", "path"], "left")
    counted = ruled.select("host", "path", "n", "rule", "rule_verdict",
                           F.when(F.col("rule").isNotNull(), F.col("n")).otherwise(0).alias("labelled"),
                           F.when(F.col("rule_verdict") == "block", F.col("n")).otherwise(0).alias("bad"))
    purity = template_purity(counted)
    found = F.when(F.col("bad_share") >= reject_from, "block").otherwise("allow")
    verdicts = counted.join(purity, ["host", "path"]).select(
        "host", "path", "rule", F.coalesce("rule_verdict", found).alias("verdict"), "template", "bad_share")
    return split.join(verdicts, ["host", "path"]).select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share")
