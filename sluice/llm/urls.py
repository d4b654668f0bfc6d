"""URL filter: written rules first, then what a host's rejected paths have in common.

The paths of a host form a tree. Segments that vary (numbers, rare words)
become wildcards, so the tree has templates such as ``/en/*`` instead of pages.
Where written rules decide, they label pages; a template's share of blocked
pages, smoothed by that of the branch it hangs on, then decides for pages that
no rule covers. A branch that does not differ from its parent by more than
chance is merged into it and takes over its share. Labels speak for the section
of the host that they lie in and for no other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.shared import prepare, staged
from sluice.session import read_table

#: (verdict, host, path); a rule covers its host, all subdomains, and paths that start with its path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Levels of the tree; what follows the last one is kept whole, as one segment.
DEPTH = 64
#: A segment is a word of its own when so many pages of its host have it. The labels of a
#: rarer one are too few to block, by themselves, the others that share its wildcard.
LEAST_PAGES = 5
#: Weight of the parent's share, in pages, and the share from which a template is blocked.
PARENT_PAGES, BLOCKED_FROM = 4.0, 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, both empty without ``://`` or for null."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that covers a page, as ``struct<rule, verdict>``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        covers = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path))
        found = F.when(covers, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """Segments with numbers as ``#``."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "#"), "/", DEPTH)


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``, an array of segments, to rows with ``host`` and ``path``."""
    rows = pages.withColumn("parts", _segments(F.col("path")))
    # Pages that differ in numbers only are one path. Tables are written first, so that joins can split large hosts.
    paths = staged(rows.groupBy("host", "parts").agg(F.count("*").alias("pages")), "paths")
    parts = paths.select("host", "parts", "pages", F.posexplode("parts").alias("depth", "part"))
    words = parts.groupBy("host", "depth", "part").agg(F.sum("pages").alias("n")).where(F.col("n") >= LEAST_PAGES)
    words = staged(words.select("host", "depth", "part", F.col("part").alias("word")), "words")
    named = parts.join(words, ["host", "depth", "part"], "left").select(
        "host", "parts", F.struct("depth", F.coalesce("word", F.lit("*")).alias("word")).alias("at")
    )
    templates = staged(named.groupBy("host", "parts").agg(F.array_sort(F.collect_list("at"))["word"].alias("template")), "paths")
    return rows.join(templates, ["host", "parts"]).drop("parts")


def template_shares(labelled: DataFrame) -> DataFrame:
    """Smoothed share of blocked pages per ``host`` and ``template``.

    ``labelled`` has ``host, template, verdict``; a null verdict is no label.
    The share is null where the first segment has no label, and where it is a
    wildcard, which stands for many sections.
    """
    leaves = staged(
        labelled.groupBy("host", "template").agg(
            F.count("verdict").alias("labels"), F.count_if(F.col("verdict") == "block").alias("blocked")
        ),
        "templates",
    )
    # Hosts start from the share over all hosts, but never as blocked: that takes labels of their own.
    overall = min(leaves.agg(F.try_divide(F.sum("blocked"), F.sum("labels"))).first()[0] or 0.0, 0.5)
    branch = lambda depth: F.concat_ws("/", F.slice("template", F.lit(1), depth))
    branches = leaves.select(
        "host",
        "template",
        "labels",
        "blocked",
        F.explode(F.sequence(F.lit(0), F.size("template"))).alias("depth"),
    ).withColumn("branch", branch(F.col("depth")))
    nodes = branches.groupBy("host", "depth", "branch").agg(F.sum("labels").alias("n"), F.sum("blocked").alias("b"))
    walk = (
        branches.drop("labels", "blocked")
        .join(nodes, ["host", "depth", "branch"])
        .groupBy("host", "template")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "n", "b"))).alias("walk"))
    )

    def step(parent: Column, node: Column) -> Column:
        own = node["b"] / node["n"]
        error = F.sqrt(F.greatest(parent * (1 - parent), F.lit(0.01)) / node["n"])
        smoothed = (node["b"] + PARENT_PAGES * parent) / (node["n"] + PARENT_PAGES)
        return F.when((node["n"] > 0) & (F.abs(own - parent) > 2 * error), smoothed).otherwise(parent)

    labelled_section = (F.element_at("walk", 2)["n"] > 0) & (F.element_at("template", 1) != "*")
    return walk.select("host", "template", F.when(labelled_section, F.aggregate("walk", F.lit(float(overall)), step)).alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block every page: ``page_id, host, path, rule, verdict, blocked_share``.

    ``blocked_share`` is that of the page's template, and null in sections that
    no rule touches, which are allowed. Null URLs and URLs without ``://`` have
    an empty host and are judged like any other host. Repeated rows are each
    returned and counted; of equally long rules the last one listed wins. An
    empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = path_templates(split).withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    rows = staged(ruled.select("page_id", "host", "path", "template", "found.*"), "urls")
    # Written first, so that the join can split a template that holds a large share of all pages.
    shares = staged(template_shares(rows), "shares")
    by_template = F.when(F.col("share") >= BLOCKED_FROM, "block").otherwise("allow")
    return rows.join(shares, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_template).alias("verdict"), F.col("share").alias("blocked_share")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(prepare(spark), data_dir, "pages"))
