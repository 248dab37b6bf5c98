"""Judging page addresses by rules and by learned path templates.

For each host the paths form a tree of segments. Segments with figures, very
long ones and those that few paths share become the wildcard ``*``, so
``/en/4711`` and ``/en/4712`` are the one template ``/en/*``. Labelled pages give each
branch a share of good pages. A branch that does not differ significantly from
what lies above it is merged into it and takes its share; one that does keeps
its own. Templates whose smoothed share of good pages is too low are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains and the paths that start so."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    # Segments below this depth are one branch.
    depth: int = 5
    longest_segment: int = 40
    # A literal segment needs this many paths, and this share of its parent's.
    least_paths: int = 5
    least_share: float = 0.01
    # Standard errors from which two shares of good pages differ.
    difference: float = 2.6
    # Labelled pages that the corpus-wide share of good pages counts as.
    prior_weight: float = 10.0
    least_good: float = 0.5


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def host_of(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or NULL."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def _segments(path: Column, s: TemplateSettings) -> Column:
    """The path's segments down to the depth, variable ones as ``*``."""
    parts = F.slice(F.split(F.regexp_replace(path, "^/", ""), "/", s.depth + 1), 1, s.depth)
    return F.transform(parts, lambda p: F.when(p.rlike("[0-9]") | (F.length(p) > s.longest_segment), "*").otherwise(p))


def path_templates(
    pages: DataFrame, all_good: int, all_labelled: int, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """The template tree of ``pages`` (``host``, ``path``, ``good``: true, false or NULL),
    given how many pages are good and labelled in all.

    Returns ``host``, ``segments`` (as a path's own segments read), ``template`` and
    ``good_share``, the smoothed share of good pages.
    """
    s = settings
    # Equal paths are summed first, so a hot host is as small as its tree.
    tree = pages.groupBy("host", _segments(F.col("path"), s).alias("segments")).agg(
        F.count("*").alias("n"),
        F.count("good").cast("double").alias("labelled"),
        F.count_if("good").cast("double").alias("good"),
    )
    tree = tree.withColumn("template", F.expr("cast(array() as array<string>)"))
    for level in range(s.depth):
        segment = F.get("segments", F.lit(level))
        parent = Window.partitionBy("host", "template")
        paths = F.sum("n").over(Window.partitionBy("host", "template", segment))
        common = (paths >= s.least_paths) & (paths >= s.least_share * F.sum("n").over(parent))
        tree = tree.withColumn("common", common).withColumn(
            "template",
            F.when(segment.isNull(), F.col("template")).otherwise(
                F.concat("template", F.array(F.when(F.col("common"), segment).otherwise("*")))
            ),
        )
    branches = []
    for level in range(s.depth + 1):
        branch = Window.partitionBy("host", F.slice("template", 1, level)) if level else Window.partitionBy("host")
        branches.append(F.struct(F.sum("good").over(branch).alias("good"), F.sum("labelled").over(branch).alias("labelled")))
    tree = tree.select("host", "segments", "template", F.array(*branches).alias("branches"))
    start = F.struct(F.lit(float(all_good)).alias("good"), F.lit(float(all_labelled)).alias("labelled"))
    prior = (all_good + 1) / (all_labelled + 1)

    def keep_or_merge(above: Column, own: Column) -> Column:
        share = (above["good"] + 1) / (above["labelled"] + 2)
        error = F.sqrt(share * (1 - share) / F.greatest(own["labelled"], F.lit(1.0)))
        differs = F.abs(own["good"] / F.greatest(own["labelled"], F.lit(1.0)) - share) > s.difference * error
        return F.when((own["labelled"] > 0) & differs, own).otherwise(above)

    merged = F.aggregate("branches", start, keep_or_merge)
    return tree.select(
        "host",
        "segments",
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        _let(merged, lambda m: (m["good"] + s.prior_weight * prior) / (m["labelled"] + s.prior_weight)).alias("good_share"),
    )


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Allow or block every row of ``pages``.

    ``labelled`` holds ``url`` and ``good`` (boolean). Returns the id, ``host``, ``path``,
    ``rule`` (the rule's text, else NULL), ``verdict``, ``template`` and ``good_share``. A
    NULL url or one without ``://`` has an empty host and path and is judged like any
    other branch; repeated rows are each judged; without labels all is allowed.
    """
    judged = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    known = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    unknown = judged.select("host", "path", F.lit(None).cast("boolean").alias("good"))
    totals = known.agg(F.count_if("good"), F.count("good")).first()
    templates = path_templates(known.unionByName(unknown), *totals, settings)
    judged = judged.withColumn("segments", _segments(F.col("path"), settings))
    judged = judged.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("good_share") < settings.least_good, "block").otherwise("allow")
    return judged.join(templates, ["host", "segments"], "left").select(
        id_col,
        "host",
        "path",
        F.col("matched.rule").alias("rule"),
        F.coalesce("matched.verdict", learned).alias("verdict"),
        "template",
        "good_share",
    )
