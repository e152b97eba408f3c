"""Verdicts on URLs by written rules and, beyond them, by learnt path templates.

The paths of each host form a tree.  Where a place in the path takes many
values it becomes a wildcard, branches with like shares of blocked pages are
judged together, and a template is rejected if its labelled pages are nearly all
blocked, after smoothing towards a low prior.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Path segments with a place of their own in the tree; what follows is one wildcard.
DEPTH = 4
#: A place is variable if it has so many values and so few pages a value.
MANY_VALUES, PAGES_A_VALUE = 10, 20
#: Parts that the pages of one host are spread over where they meet what was learnt about it.
SPREAD = 32
#: Weight and share of blocked pages of the prior; smoothed share from which a template is rejected.
PRIOR_PAGES, PRIOR_BLOCKED, REJECTED_SHARE = 4, 0.1, 0.8
#: Labelled pages that a branch needs to be compared, and how many deviations still count as alike.
COMPARED_PAGES, ALIKE_DEVIATIONS = 3, 2.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, from a path's start on."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rules: list[Rule], value: str) -> Column:
    """The longest fitting rule's text or verdict, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col("path").startswith(rule.path)
        found = F.when(fits, rule.verdict if value == "verdict" else rule.host + rule.path).otherwise(found)
    return found


def _spread_join(pages: DataFrame, learnt: DataFrame) -> DataFrame:
    """Left join by host and template, a host's pages in ``SPREAD`` parts so that no task gets them all.

    ``learnt`` has at most one row per template and is repeated for every part.
    """
    copies = learnt.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return pages.join(copies, ["host", "template", "part"], "left")


def _with_templates(pages: DataFrame) -> DataFrame:
    """Add each page's template, widening one place of the path after the other."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    part = F.pmod(F.xxhash64("page_id", "path"), F.lit(SPREAD)).cast("int")
    pages = pages.withColumns({"segments": segments, "template": F.lit(""), "part": part})
    for depth in range(DEPTH):
        pages = pages.withColumn("value", F.get("segments", F.lit(depth)))
        values = pages.filter("value IS NOT NULL").groupBy("host", "template", "value").agg(F.count("*").alias("n"))
        places = values.groupBy("host", "template").agg(F.count("*").alias("values"), F.sum("n").alias("n"))
        variable = (F.col("values") >= MANY_VALUES) & (F.col("n") < F.col("values") * PAGES_A_VALUE)
        variable = places.filter(variable).select("host", "template", F.lit("*").alias("wildcard"))
        pages = _spread_join(pages, variable)
        step = F.concat(F.lit("/"), F.coalesce(F.when(F.col("value").isNotNull(), F.col("wildcard")), "value"))
        pages = pages.withColumn("template", F.concat("template", F.coalesce(step, F.lit("")))).drop("wildcard")
    deeper = F.when(F.size("segments") > DEPTH, "/**").otherwise("")
    return pages.withColumn("template", F.concat("template", deeper)).drop("segments", "value")


def _rejected_templates(pages: DataFrame) -> DataFrame:
    """(host, template) of templates whose labelled pages are nearly all blocked."""
    blocked = F.col("label") == "block"
    templates = pages.filter("label IS NOT NULL").groupBy("host", "template").agg(
        F.count("*").alias("labelled"), F.count_if(blocked).alias("blocked")
    )
    branch = F.regexp_replace("template", "/[^/]*$", "")
    compared = F.col("labelled") >= COMPARED_PAGES
    siblings = Window.partitionBy("host", "parent", "compared")
    share = F.sum("blocked").over(siblings) / F.sum("labelled").over(siblings)
    templates = templates.withColumns({"parent": branch, "compared": compared}).withColumn("share", share)
    spread = F.sqrt(F.col("labelled") * F.col("share") * (1 - F.col("share")))
    gap = F.abs(F.col("blocked") - F.col("labelled") * F.col("share"))
    alike = F.col("compared") & (gap <= ALIKE_DEVIATIONS * spread)
    # Templates unlike their siblings are judged alone.
    group = F.when(alike, F.lit("")).otherwise(F.col("template"))
    merged = Window.partitionBy("host", "parent", "own")
    templates = templates.withColumn("own", group)
    purity = (F.sum("blocked").over(merged) + PRIOR_PAGES * PRIOR_BLOCKED) / (
        F.sum("labelled").over(merged) + PRIOR_PAGES
    )
    return templates.withColumn("purity", purity).filter(F.col("purity") >= REJECTED_SHARE).select("host", "template")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row's ``url``: by the longest fitting rule, else by its template.

    Returns page_id, host, path, rule (or null), verdict (allow or block) and
    template.  The rules' verdicts are the labels that templates are judged by, and
    templates without labels are allowed.  Null URLs and URLs without :// have
    an empty host and path; repeated rows are judged each; an empty table gives
    no rows and further columns are ignored.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = split.withColumns({"rule": _fitting(rules, "rule"), "label": _fitting(rules, "verdict")})
    templated = _with_templates(labelled).checkpoint()
    rejected = _rejected_templates(templated).withColumn("learnt", F.lit("block"))
    return _spread_join(templated, rejected).select(
        "page_id", "host", "path", "rule", F.coalesce("label", "learnt", F.lit("allow")).alias("verdict"), "template"
    )
