"""Judges URLs by rules first and by learned path templates where no rule fits.

A URL's path becomes a template: segments that vary from page to page turn into
wildcards, first by their shape (digits, long hashes), then where a branch of the
host's tree has many children with few pages each. Labelled pages give each
branch a share of blocked pages. A branch that does not differ from its parent
beyond chance is merged with it and judged by the parent's labels; the others are
smoothed towards it. A branch without labels is merged too if its parent's labels
come from several branches: a single one does not tell what its neighbours are
like. Templates that are almost purely blocked are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.line_dedup import LOWER, UPPER
from tickwise.llm.skew import salted_lookup

#: Segments of a path that a template keeps apart.
DEPTH = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL, without query and fragment; both empty if it has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, as ``host/path``, that fits the host or a parent domain of it and the start of the path."""
    fits = []
    for rule in sorted(rules, key=lambda x: (-len(x), x)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _shape(segment: Column) -> Column:
    """A segment with a digit, or a very long one, varies from page to page."""
    return F.when(segment.rlike("[0-9]") | (F.length(segment) > 40), F.lit("*")).otherwise(F.coalesce(segment, F.lit("")))


def learn_templates(pages: DataFrame, max_children: int = 50, min_pages_per_child: int = 5, weight: float = 5.0,
                    z: float = 2.0) -> DataFrame:
    """Share of blocked pages per ``template``, from ``template, host, s1.., blocked`` (null where unlabelled).

    Returns ``template, labelled, purity``; ``labelled`` counts the pages that the
    purity rests on, all of the template's own host. Work after the first grouping grows
    with the number of templates, not of pages.
    """
    levels = [f"s{i}" for i in range(1, DEPTH + 1)]
    tree = pages.groupBy("template", "host", *levels).agg(
        F.count("*").alias("pages"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("hits"))
    for i, level in enumerate(levels):
        parent = ["host", *levels[:i]]
        wide = (tree.groupBy(*parent, level).agg(F.sum("pages").alias("pages"))
                .groupBy(*parent).agg(F.count("*").alias("children"), F.sum("pages").alias("pages"))
                .filter((F.col("children") > max_children) & (F.col("pages") < F.col("children") * min_pages_per_child))
                .select(*parent, F.lit(True).alias("wide")))
        tree = tree.join(wide, parent, "left").withColumn(level, F.when(F.col("wide"), F.lit("*")).otherwise(F.col(level))).drop("wide")

    total = tree.agg(F.sum("hits").alias("hits"), F.sum("labelled").alias("labelled")).first()
    purity = F.lit((total["hits"] or 0) / max(1, total["labelled"] or 0))
    labelled, merges = F.col("_n"), F.lit(True)
    for i in range(DEPTH + 1):
        branch = Window.partitionBy("host", *levels[:i])
        tree = tree.withColumn("_n", F.sum("labelled").over(branch)).withColumn("_hits", F.sum("hits").over(branch))
        noise = F.sqrt(F.greatest(purity * (1 - purity), F.lit(0.01)) / F.greatest("_n", F.lit(1)))
        differs = (F.col("_n") > 0) & (F.abs(F.col("_hits") / F.greatest("_n", F.lit(1)) - purity) > z * noise)
        own = (F.col("_hits") + weight * purity) / (F.col("_n") + weight)
        tree = tree.withColumns({
            "purity": F.when(differs, own).otherwise(purity),
            "_labelled": F.when(differs, F.col("_n")).when((F.col("_n") > 0) | merges, labelled).otherwise(F.lit(0))})
        if i < DEPTH:
            child = F.when(F.col("labelled") > 0, F.col(levels[i]))
            several = F.coalesce(F.min(child).over(branch) != F.max(child).over(branch), F.lit(False))
            tree = tree.withColumn("_merges", several | (F.col("_n") == 0))
        purity, labelled, merges = F.col("purity"), F.col("_labelled"), F.col("_merges")
    return tree.select("template", labelled.alias("labelled"), "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str], reject_purity: float = 0.9, min_labelled: int = 5,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest fitting
    one decides and also labels the page for the templates. Other pages are
    blocked only when their template, or the branch it is merged with, has at least
    ``min_labelled`` labelled pages and is blocked at a smoothed share of ``reject_purity`` or more. A null URL,
    or one without ``://``, has an empty host and path and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"))
    parts = F.split("path", "/", -1)
    judged = (parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumn("ruled", F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                                              F.lit(None).cast("string")))
              .withColumns({f"s{i}": _shape(F.get(parts, F.lit(i))) for i in range(1, DEPTH + 1)})
              .withColumn("template", F.concat_ws("/", "host", *[f"s{i}" for i in range(1, DEPTH + 1)])))
    templates = learn_templates(judged.withColumn("blocked", F.col("ruled") == "block"))
    bad = (templates.filter((F.col("purity") >= reject_purity) & (F.col("labelled") >= min_labelled))
           .select("template", F.lit("block").alias("learned")))
    return (salted_lookup(judged, bad, "template", "page_id")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", "learned", F.lit("allow")).alias("verdict")))
