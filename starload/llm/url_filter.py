"""Which urls to crawl or keep: listed rules first, learned path templates for the rest.

The paths of every host form a tree of segments. Below each node, segments that
are mostly different from url to url are generalised to ``*``. Sibling branches
whose labelled urls are blocked about equally often are merged, so that they
share their evidence, and a template is rejected when its blocked share, smoothed
with the share over all hosts, is too high. The urls that a listed rule decides
are the labelled ones. Without any in its branch, a template is allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.frames import small_side, table
from starload.session import stored

# Host and path prefix of each rule, and what it decides.
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)

# A node's segments are variable when it has at least so many different ones, and half as many as urls.
VARIABLE_VALUES = 4
PRIOR_URLS = 10
MAX_BLOCKED_SHARE = 0.5
# Two-sided 95% bound of the normal distribution, for telling branches apart.
DIFFERENT = 1.96
BROADCAST_NODES = 100_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule, with its verdict, that fits the host or a parent domain and the start of the path; or null."""
    fits = [
        F.when(
            F.concat(F.lit("."), host).endswith("." + rule.partition("/")[0])
            & path.startswith("/" + rule.partition("/")[2]),
            F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    ]
    return F.coalesce(*fits)


def with_templates(urls: DataFrame) -> DataFrame:
    """Add ``parent`` and ``template``, a path's place in its host's tree.

    At each node, from the root down, segments are variable and become ``*`` when
    the node has at least ``VARIABLE_VALUES`` different ones and half as many as
    urls. A node with fewer urls, or with a single path, has no variable segments
    further down, so the rest of its paths is taken as it is.
    """
    columns = [*urls.columns, "parent", "template"]
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = urls.withColumns({"rest": segments, "parent": F.lit(""), "template": F.lit("")})
    placed = urls.where("size(rest) = 0").select(columns)
    urls = stored(urls.where("size(rest) > 0"), "url-paths")
    while not urls.isEmpty():
        values = urls.groupBy("host", "template", F.col("rest")[0].alias("segment")).agg(
            F.count("*").alias("n"), F.min("rest").alias("least"), F.max("rest").alias("most")
        )
        nodes = values.groupBy("host", "template").agg(
            F.sum("n").alias("n"), F.count("*").alias("n_values"), F.min("least").alias("least"), F.max("most").alias("most")
        )
        nodes = nodes.select(
            "host",
            "template",
            F.expr(f"n_values >= {VARIABLE_VALUES} and 2 * n_values >= n").alias("variable"),
            F.expr(f"n < {VARIABLE_VALUES} or least = most").alias("plain"),
        )
        nodes = stored(nodes.where("variable or plain"), "url-nodes")
        urls = urls.join(small_side(nodes, BROADCAST_NODES), ["host", "template"], "left")
        taken = F.when(F.col("plain"), F.col("rest")).when(F.col("variable"), F.array(F.lit("*"))).otherwise(F.slice("rest", 1, 1))
        urls = urls.withColumn("taken", taken).withColumns(
            {
                "parent": F.concat_ws("/", "template", F.expr("slice(taken, 1, size(taken) - 1)")),
                "template": F.concat_ws("/", "template", "taken"),
                "rest": F.expr("slice(rest, size(taken) + 1, size(rest))"),
            }
        )
        urls = stored(urls.select(*columns, "rest"), "url-paths")
        placed = placed.unionByName(urls.where("size(rest) = 0").select(columns))
        urls = urls.where("size(rest) > 0")
    return placed


def template_shares(urls: DataFrame) -> DataFrame:
    """The smoothed blocked share of every template, from urls with ``blocked`` true, false or (unlabelled) null.

    It is null where the template's branch has no labelled urls.
    """
    templates = urls.groupBy("host", "parent", "template").agg(
        F.count("blocked").alias("labelled"), F.count_if("blocked").alias("bad")
    )
    labelled, bad = templates.agg(F.sum("labelled"), F.sum("bad")).first()
    prior = bad / labelled if labelled else 0.0
    siblings = Window.partitionBy("host", "parent")
    pooled = F.sum("bad").over(siblings) / F.nullif(F.sum("labelled").over(siblings), F.lit(0))
    error = F.sqrt(pooled * (1 - pooled) / F.nullif("labelled", F.lit(0)))
    alike = F.coalesce(F.abs(F.col("bad") / F.nullif("labelled", F.lit(0)) - pooled) <= DIFFERENT * error, F.lit(False))
    # Branches that differ from their siblings, or have no labels, stand for themselves.
    branch = F.when(~alike, F.col("template"))
    merged = Window.partitionBy("host", "parent", "branch")
    evidence = F.sum("labelled").over(merged)
    share = F.when(evidence > 0, (F.sum("bad").over(merged) + PRIOR_URLS * prior) / (evidence + PRIOR_URLS))
    return templates.withColumn("branch", branch).select("host", "template", share.alias("blocked_share"))


def judge_urls(
    urls: DataFrame, url: str = "url", key: str = "page_id", rules: Iterable[tuple[str, str]] = RULES
) -> DataFrame:
    """``key``, host, path, listed rule and verdict (``allow`` or ``block``) of every url.

    Null urls and those without ``://`` have an empty host and path, which no
    rule fits. Repeated rows are judged alike and all returned.
    """
    columns = urls.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").cast("string").alias("url"))
    columns = columns.select("key", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    listed = columns.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    placed = stored(with_templates(listed.withColumn("blocked", F.col("listed.verdict") == "block")), "url-templates")
    rejected = template_shares(placed).where(F.col("blocked_share") > MAX_BLOCKED_SHARE)
    rejected = small_side(rejected.select("host", "template", F.lit("block").alias("learned")).distinct(), BROADCAST_NODES)
    return placed.join(rejected, ["host", "template"], "left").select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "learned", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(table(spark, folder, "pages"))
