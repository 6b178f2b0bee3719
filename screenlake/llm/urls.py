"""URL filtering by rules and by a tree of path templates for each host.

Given rules decide first; the longest rule that fits wins.  Their verdicts also
label the urls they cover.  For every host, paths form a tree whose variable
segments are generalised: numbers always, other segments when they are rare
among their siblings.  Rare segments with labelled urls stay as they are next to
unlabelled ones, so a rule for one section says nothing about others.  Sibling templates whose shares of blocked urls do not
differ significantly are merged.  A template is blocked when its share of
blocked urls, smoothed towards the overall share, is high enough, which extends
the rules to urls of the same kind.

Defined results: a url that is NULL or has no ``://`` has an empty host and
path and is allowed.  Templates without labelled urls are allowed.  Repeated
rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

Rule = tuple[str, str, str]
#: Verdict, host and path start of the rules for the crawl.
CRAWL_RULES: tuple[Rule, ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Segments of a path that templates tell apart, or more if a rule has more; what follows is one wildcard.
DEPTH = 4
#: A segment stays literal when at least this share of its siblings' urls has it.
LITERAL_SHARE = 0.02
#: Labelled urls' worth of weight that the overall share has in each template.
SMOOTHING = 5.0
BLOCKED_SHARE = 0.8
#: Standard errors by which siblings may differ and still be merged.
SAME_WITHIN = 2.0


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``verdict`` and ``rule`` of the longest fitting rule, else NULL; for lists of up to some hundred rules."""
    found = [F.lit(None).cast("struct<verdict: string, rule: string>")]
    for verdict, site, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found.insert(-1, F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(site + start).alias("rule"))))
    return F.coalesce(*found)


def _generalised(shapes: DataFrame, depth: int) -> DataFrame:
    """Add ``template`` to ``host, shape, n, known, ...``: the shape with rare segments as wildcards, level by level."""
    rows = shapes.withColumn("_parts", F.split("shape", "/")).withColumn("template", F.lit(""))
    for level in range(1, depth + 1):
        rows = rows.withColumn("_part", F.get("_parts", F.lit(level)))
        same, siblings = Window.partitionBy("host", "template", "_part"), Window.partitionBy("host", "template")
        common = F.sum("n").over(same) >= LITERAL_SHARE * F.sum("n").over(siblings)
        separates = (F.sum("known").over(same) > 0) & (F.sum("known").over(siblings) < F.sum("n").over(siblings))
        rows = rows.withColumn("_kept", F.when(common | separates, F.col("_part")).otherwise("*"))
        rows = rows.withColumn("template", F.when(F.col("_part").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), "_kept")))
    more = F.when(F.size("_parts") > depth + 1, F.lit("/**")).otherwise("")
    return rows.withColumn("template", F.concat("template", more)).drop("_parts", "_part", "_kept")


def judged_templates(urls: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``host, shape, template, blocked_share`` from ``host, shape, blocked``; ``blocked`` is NULL without a label.

    Urls are counted by host and shape first, so later steps see few rows.
    """
    shapes = urls.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("blocked").alias("known"), F.sum(F.col("blocked").cast("int")).alias("bad"))
    rows = _generalised(shapes.fillna(0, ["bad"]), depth).withColumn("_parent", F.regexp_replace("template", "/[^/]*$", ""))
    template, siblings = Window.partitionBy("host", "template"), Window.partitionBy("host", "_parent")
    for name in ("known", "bad"):
        rows = rows.withColumn(f"_{name}", F.sum(name).over(template)).withColumn(f"_all_{name}", F.sum(name).over(siblings))
    total = shapes.agg((F.sum("bad") / F.sum("known")).alias("_prior"))
    share, joint = F.try_divide("_bad", "_known"), F.try_divide("_all_bad", "_all_known")
    error = F.sqrt(joint * (1 - joint) * (F.try_divide(F.lit(1.0), "_known") + F.try_divide(F.lit(1.0), "_all_known")))
    merged = F.coalesce(F.abs(share - joint) <= SAME_WITHIN * error, F.lit(False))
    bad, known = F.when(merged, F.col("_all_bad")).otherwise(F.col("_bad")), F.when(merged, F.col("_all_known")).otherwise(F.col("_known"))
    smoothed = (bad + SMOOTHING * F.coalesce("_prior", F.lit(0.0))) / (known + SMOOTHING)
    judged = rows.join(F.broadcast(total), F.lit(True)).withColumn("blocked_share", F.when(known > 0, smoothed).otherwise(0.0))
    return judged.select("host", "shape", "template", "blocked_share")


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host, path, rule, template, blocked_share, verdict`` to rows with a ``url``."""
    added = ("host", "path", "rule", "template", "blocked_share", "verdict")
    rows = pages.drop(*added).withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("_shape", F.regexp_replace("path", "[0-9]+", "#"))
    labelled = rows.select("host", F.col("_shape").alias("shape"), (F.col("_rule.verdict") == "block").alias("blocked"))
    depth = max([DEPTH, *(start.count("/") for _, _, start in rules)])
    templates = judged_templates(labelled, depth).withColumnsRenamed({"host": "_host", "shape": "_known_shape"})
    joined = rows.join(templates, (F.col("host") == F.col("_host")) & (F.col("_shape") == F.col("_known_shape")), "left")
    learned = F.when(F.col("blocked_share") >= BLOCKED_SHARE, "block").otherwise("allow")
    joined = joined.withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", learned))
    return joined.select(*(c for c in pages.columns if c not in added), *added)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each crawled page's url is allowed or blocked, and by which rule or template."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).drop("url")
