"""URL filtering by hand-written rules and learned path templates.

A rule names a host and the start of a path.  Where no rule fits, the
templates of the host decide.  A template is a path whose variable segments
are wildcards: below each branch of a host's path tree, segments that hardly
ever repeat become ``*``.  At every level, mostly good siblings are merged into
one branch, and mostly bad ones into another, but for those whose share of
blocked urls differs significantly from that of the others.  A template is rejected when too few of its labelled urls are
good, with the share drawn towards good where labels are few.

Labels are the urls that a rule decides.  A template that holds none says
nothing about its urls and is allowed, whatever its siblings are like.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.session import save_table
from placeweave.sources.tables import read_table


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, from a path on."""

    verdict: str
    host: str
    path: str


#: The rules of the page filter.
PAGE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Levels of the path tree; what lies deeper is one last wildcard.
LEVELS = 4
#: A branch with at least this many urls can have variable segments.
LEAST_URLS = 5
#: Segments vary when there are more distinct ones than this share of the urls.
VARIABLE_SHARE = 0.2
#: Branches differ when their blocked shares lie this many standard errors apart.
Z_APART = 2.58
#: Good urls that every template is credited with.
PRIOR_WEIGHT = 10.0
#: A template with a lower share of good urls is rejected.
LEAST_PURITY = 0.5
#: Stand for the merged siblings below one branch.
MERGED_GOOD, MERGED_BAD = "(good)", "(bad)"
#: A branch with more than this part of all urls is hot; at most as many are, so they can be broadcast.
HOT_PART = 1000


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits as a struct ``size, rule, verdict``, or null.

    Of rules of one length the last in text order counts.
    """
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(
                F.lit(len(r.host + r.path)).alias("size"),
                F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fits))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], levels: int = LEVELS) -> DataFrame:
    """A verdict for every url of ``pages`` (``page_id, url``).

    Returns ``page_id, host, path, rule, verdict, template, purity``; ``rule``
    is null where the template decides.  A null url or one without ``://`` has
    an empty host and path and is judged like any other host.  Repeated rows
    are judged alike.  ``purity`` is null for templates without labelled urls,
    which are allowed.  Other columns are ignored.
    """
    hot = pages.count() // HOT_PART
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    steps = F.split(F.regexp_replace("path", "^/", ""), "/", levels + 1)
    urls = urls.withColumn("fit", fit).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("ruled"),
        steps.alias("steps"), F.lit("").alias("template"),
    )
    for level in range(levels):
        urls = _next_level(urls, level, hot)
    deeper = F.when(F.size("steps") > levels, F.concat("template", F.lit("/**"))).otherwise(F.col("template"))
    urls = save_table(urls.withColumn("template", deeper).drop("steps"), "url-templates")

    counts = urls.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("urls"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("bad")
    )
    branches = save_table(counts.where((F.col("labelled") > 0) | (F.col("urls") > hot)), "url-branches")
    purity = template_purity(branches.where(F.col("labelled") > 0))
    purity = save_table(branches.select("host", "template", "urls").join(purity, ["host", "template"], "left"), "template-purity")
    learned = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return _with_facts(urls, purity, hot).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"),
        F.coalesce("merged", "template").alias("template"), "purity",
    )


def _with_facts(urls: DataFrame, branches: DataFrame, hot: int) -> DataFrame:
    """Left join of ``urls`` with what is known of their ``host, template``.

    Branches of more than ``hot`` urls are broadcast, and their urls spread
    over all tasks of the join with the other branches.
    """
    facts = [c for c in branches.columns if c not in ("host", "template", "urls")]
    known = branches.select("host", "template", F.struct(*facts).alias("fact"), "urls")
    large = known.where(F.col("urls") > hot).select("host", "template", F.col("fact").alias("large"))
    small = known.where(F.col("urls") <= hot).select("host", "template", "fact", F.lit(0).cast("long").alias("spread"))
    spread = F.when(F.col("large").isNotNull(), F.xxhash64("page_id", "path")).otherwise(0)
    urls = urls.join(F.broadcast(large), ["host", "template"], "left").withColumn("spread", spread)
    # A spread url can meet no other branch: its own is among the large ones.
    joined = urls.join(small, ["host", "template", "spread"], "left").withColumn("fact", F.coalesce("large", "fact"))
    return joined.select("*", "fact.*").drop("large", "fact", "spread")


def _next_level(urls: DataFrame, level: int, hot: int) -> DataFrame:
    """Add one segment to each template, as a wildcard where segments vary."""
    step = F.get("steps", F.lit(level))
    nodes = urls.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("urls"), F.count(step).alias("below"), F.approx_count_distinct(step).alias("segments")
    )
    varies = (F.col("below") >= LEAST_URLS) & (F.col("segments") > F.col("below") * VARIABLE_SHARE)
    nodes = nodes.select("host", "template", "urls", varies.alias("varies")).where(F.col("varies") | (F.col("urls") > hot))
    segment = F.when(F.col("varies") | step.rlike("^[0-9]+$"), "*").otherwise(step)
    grown = F.when(step.isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), segment))
    return _with_facts(urls, nodes, hot).withColumn("template", grown).drop("varies")


def template_purity(branches: DataFrame) -> DataFrame:
    """The smoothed share of good urls of each labelled template, after merging alike siblings.

    Takes ``host, template, labelled, bad`` and returns ``host, template, merged, purity``.
    """
    steps = F.split("template", "/")

    def node(depth: Column) -> Column:
        above = F.when(depth > 0, F.array_join(F.slice(steps, F.lit(1), depth), "/"))
        return F.struct(
            depth.alias("depth"), F.get(steps, depth).alias("step"), above.alias("above"),
            F.array_join(F.slice(steps, F.lit(1), depth + 1), "/").alias("prefix"),
        )

    path = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), node)
    levels = branches.select("host", "template", "labelled", "bad", F.inline(path))
    nodes = levels.groupBy("host", "above", "prefix").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    kind = F.when(2 * F.col("bad") > F.col("labelled"), MERGED_BAD).otherwise(MERGED_GOOD)
    nodes = nodes.where(F.col("above").isNotNull()).withColumn("kind", kind)
    siblings = nodes.groupBy("host", "above", "kind").agg(F.sum("labelled").alias("all"), F.sum("bad").alias("all_bad"))

    # A branch is compared with its other siblings of the same kind.
    others, others_bad = F.col("all") - F.col("labelled"), F.col("all_bad") - F.col("bad")
    pooled = F.col("all_bad") / F.col("all")
    error = F.sqrt(pooled * (1 - pooled) * F.try_divide(F.col("all"), F.col("labelled") * others))
    near = F.abs(F.col("bad") / F.col("labelled") - F.try_divide(others_bad, others)) <= Z_APART * error
    alike = nodes.join(siblings, ["host", "above", "kind"]).where(near).select("host", "prefix", F.col("kind").alias("alike"))

    named = levels.join(alike, ["host", "prefix"], "left").groupBy("host", "template", "labelled", "bad").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.coalesce("alike", "step").alias("step")))).alias("path")
    )
    named = named.withColumn("merged", F.array_join("path.step", "/"))
    groups = named.groupBy("host", "merged").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    good = F.col("labelled") - F.col("bad") + PRIOR_WEIGHT
    groups = groups.select("host", "merged", (good / (F.col("labelled") + PRIOR_WEIGHT)).alias("purity"))
    return named.select("host", "template", "merged").join(groups, ["host", "merged"])


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page url of ``root`` with its host, path, rule and verdict."""
    return judge_urls(read_table(spark, root, "pages"), PAGE_RULES)
