"""Judge urls by host rules and by a tree of path templates for each host.

Paths of one host that differ only in a number, a date or an item's name come from one
template. The tree starts at the host and takes one path segment a level: segments that
vary become the wildcard ``*``, branches with much the same share of bad pages are merged,
and a template is rejected when its smoothed share of bad labels is high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import fresh, read, settle

#: Prefix rules: what to do with a host, its subdomains and the paths below the prefix.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: A segment position varies if it has so many values, and one for each so many pages at least.
VALUES, PAGES_PER_VALUE = 8, 4
#: Weight, in pages, of the share of bad pages among all labelled ones.
PRIOR_PAGES = 4.0
#: Branches whose shares of bad pages lie within so many standard errors are merged.
ALIKE = 1.96
REJECT = 0.5


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), letters, letters.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none fits."""
    fitting = []
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def templates(pages: DataFrame) -> DataFrame:
    """One row for each host and path of ``pages`` (host, path, bad, good) with its ``template``.

    ``bad`` and ``good`` count the labelled pages; both are added up. ``above`` lists the
    nodes of the tree over the template, from the host's root down. A number within a
    segment always varies. Other segments vary where their position in the tree has many
    values in relation to its pages. Repeated paths are one row, so a busy host costs no
    more than its distinct paths. The tree grows by a level at a time, wherever enough paths
    are left for a segment to vary; the rest of a path below that is one last node.
    """
    steps = F.split(F.regexp_replace(F.ltrim(F.col("path"), F.lit("/")), r"[0-9]+", "#"), "/")
    growing = settle(pages.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"), F.sum("good").alias("good"))
                     .withColumns({"steps": steps, "template": F.lit(""), "above": F.array().cast("array<string>")}))
    grown, node = [], ["host", "template"]
    while not grown or not growing.isEmpty():
        step = F.get("steps", F.lit(0))
        branches = (growing.groupBy(*node, step.alias("step")).agg(F.sum("pages").alias("pages"), F.count("*").alias("paths"))
                    .groupBy(*node).agg(F.count("*").alias("values"), F.sum("pages").alias("below"), F.sum("paths").alias("paths")))
        varies = (F.col("values") >= VALUES) & (F.col("values") * PAGES_PER_VALUE >= F.col("below"))
        few = F.col("paths") < VALUES
        name = F.when(few, F.array_join("steps", "/")).when(varies, "*").otherwise(step)
        left = F.when(~few, F.slice("steps", 2, F.greatest(F.size("steps"), F.lit(1)))).otherwise(F.array().cast("array<string>"))
        level = settle(growing.join(branches, node).select(
            "host", "path", "pages", "bad", "good", left.alias("steps"), F.concat("template", F.lit("/"), name).alias("template"),
            F.array_append("above", F.col("template")).alias("above")))
        grown.append(level.where(F.size("steps") == 0))
        growing = level.where(F.size("steps") > 0)
    return reduce(DataFrame.union, grown).drop("steps", "pages")


def rejected_templates(tree: DataFrame) -> DataFrame:
    """Host and template of those whose smoothed share of bad labels is above ``REJECT``.

    A node of the tree has the labels of all pages below it. It takes those of its parent
    where its own share can't be told from the parent's. A template without a label is
    judged by the nearest node above it that has one; on a host without any, it stays.
    """
    lineage = (tree.groupBy("host", "template", "above").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
               .select("host", "template", "bad", "good", F.posexplode(F.array_append("above", F.col("template"))).alias("depth", "node"),
                       F.array_append("above", F.col("template")).alias("line"))
               .withColumn("parent", F.get("line", F.greatest(F.col("depth") - 1, F.lit(0)))).drop("line"))
    labelled = (lineage.where(F.col("bad") + F.col("good") > 0).groupBy("host", "node", "parent", "depth")
                .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    around = labelled.select("host", F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"),
                             F.col("bad").alias("bad around"), F.col("good").alias("good around"))
    prior = tree.agg(F.sum("bad") / F.nullif(F.sum(F.col("bad") + F.col("good")), F.lit(0))).head()[0] or 0.0
    own, pool = F.col("bad") + F.col("good"), F.col("bad around") + F.col("good around")
    share = F.col("bad around") / pool
    alike = F.coalesce(F.abs(F.col("bad") / own - share) <= ALIKE * F.sqrt(share * (1 - share) / own), F.lit(False))
    bad, pages = F.when(alike, F.col("bad around")).otherwise(F.col("bad")), F.when(alike, pool).otherwise(own)
    purity = (bad + PRIOR_PAGES * prior) / (pages + PRIOR_PAGES)
    judged = labelled.join(around, ["host", "parent", "depth"], "left").select("host", "node", "depth", (purity > REJECT).alias("rejected"))
    return (lineage.select("host", "template", "node", "depth").join(judged, ["host", "node", "depth"])
            .groupBy("host", "template").agg(F.max_by("rejected", "depth").alias("rejected")).where("rejected").select("host", "template"))


def judge(pages: DataFrame, url: str = "url", rules: dict[str, str] = RULES, into: str = "judged") -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule and verdict (``allow`` or ``block``).

    A rule names a host, its subdomains and a path prefix; the longest that fits decides.
    The pages that rules decide are the labels from which the templates learn, and the
    templates decide all other pages. A null url, or one without ``://``, has an empty
    host and path. A column named ``into`` is replaced; other columns and rows stay.
    """
    host, path, ruled, bad_path = (fresh(pages, name) for name in ("host", "path", "ruled", "bad path"))
    link = F.coalesce(F.col(url), F.lit(""))
    rows = (pages.withColumn(host, host_of(link)).withColumn(path, path_of(link))
            .withColumn(ruled, rule_for(F.col(host), F.col(path), rules)))
    verdict = F.col(ruled)["verdict"]
    tree = templates(rows.select(F.col(host).alias("host"), F.col(path).alias("path"),
                                 F.coalesce((verdict == "block").cast("long"), F.lit(0)).alias("bad"),
                                 F.coalesce((verdict == "allow").cast("long"), F.lit(0)).alias("good")))
    rejected = (tree.join(rejected_templates(tree), ["host", "template"], "left_semi")
                .select(F.col("host").alias(host), F.col("path").alias(path), F.lit(True).alias(bad_path)))
    learned = F.when(F.col(bad_path), "block").otherwise("allow")
    return (rows.join(rejected, [host, path], "left")
            .withColumn(into, F.struct(F.col(host).alias("host"), F.col(path).alias("path"),
                                       F.col(ruled)["rule"].alias("rule"), F.coalesce(verdict, learned).alias("verdict")))
            .select(*[f"`{c}`" for c in pages.columns if c != into], into))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge(read(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "judged.*")
