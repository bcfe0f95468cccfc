"""Judge URLs by rules and, where none fits, by the record of their path template.

For each host the path segments that many URLs share are kept and all others
become wildcards, which gives a tree of path templates. Branches whose labelled
purity does not differ significantly from that of their siblings together are
merged. A template is rejected when its purity, smoothed towards its host's and
the whole table's, is too low.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from errorlens.llm.stages import small_side, stored

#: A segment is kept if at least so many URLs of its host have it there, and this share of them.
MIN_SUPPORT = 5
MIN_SHARE = 0.02
#: Segments beyond this depth are one wildcard.
MAX_DEPTH = 8
#: Branches merge when their purity is within so many standard errors of their siblings'.
MERGE_Z = 1.96
#: Labelled URLs that the purity of the level above counts for.
PRIOR_WEIGHT = 10.0
MIN_PURITY = 0.3


class Rule(NamedTuple):
    """verdict is allow or block; address is a host and the start of a path."""

    verdict: str
    address: str


SITE_RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ://."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(whole, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(whole, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's; else null.

    A struct of verdict and address. `rules` is a short list held in the expression.
    """
    out = F.lit(None).cast("struct<verdict:string,address:string>")
    for rule in sorted(rules, key=lambda r: len(r.address)):
        site, slash, rest = rule.address.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{site}") & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"),
                                    F.lit(rule.address).alias("address"))).otherwise(out)
    return out


def path_templates(urls: DataFrame) -> DataFrame:
    """Add `template`, the generalised path segments, to a table with host and path."""
    split = urls.withColumn("segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    counts = (split.select("host", F.posexplode(F.slice("segments", 1, MAX_DEPTH)).alias("depth", "segment"))
              .groupBy("host", "depth", "segment").count())
    levels = counts.groupBy("host", "depth").agg(F.sum("count").alias("all"))
    shared = stored(counts.filter(F.col("count") >= MIN_SUPPORT).join(levels, ["host", "depth"])
                    .filter(F.col("count") >= MIN_SHARE * F.col("all"))
                    .groupBy("host").agg(F.collect_set(F.struct("depth", "segment")).alias("shared")), "shared-segments")
    size = shared.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size("shared")), F.lit(0))).first()[0]
    known = F.coalesce("shared", F.expr("cast(array() as array<struct<depth:int,segment:string>>)"))
    general = F.transform(
        F.slice("segments", 1, MAX_DEPTH),
        lambda s, i: F.when(F.array_contains(known, F.struct(i.alias("depth"), s.alias("segment"))), s)
        .otherwise("*"))
    deep = F.when(F.size("segments") > MAX_DEPTH, F.array(F.lit("**"))).otherwise(
        F.expr("cast(array() as array<string>)"))
    return (split.join(small_side(shared, size, 64), "host", "left").withColumn("template", F.concat(general, deep))
            .drop("segments", "shared"))


def template_purity(urls: DataFrame) -> DataFrame:
    """Smoothed purity of every host's templates.

    `urls` has host, template and bad (1, 0, or null where unlabelled). Without
    any label every purity is 1.
    """
    table = urls.groupBy("host", "template").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    depth = F.expr("size(template) - array_position(reverse(transform(template, s -> s != '*' and s != '**')), true)")
    table = table.withColumn("last", depth).withColumn(
        "siblings", F.transform("template", lambda s, i: F.when(i == F.col("last"), F.lit("*")).otherwise(s)))

    group = Window.partitionBy("host", "siblings")
    table = table.withColumns({"group_n": F.sum("n").over(group), "group_bad": F.sum("bad").over(group)})
    share = F.col("group_bad") / F.greatest("group_n", F.lit(1))
    error = F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    alike = (F.col("n") == 0) | (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - share) <= MERGE_Z * error)
    table = table.withColumns({"branch_n": F.when(alike, F.col("group_n")).otherwise(F.col("n")),
                               "branch_bad": F.when(alike, F.col("group_bad")).otherwise(F.col("bad"))})

    overall = table.agg((1 - F.sum("bad") / F.greatest(F.sum("n"), F.lit(1))).alias("overall")).first()["overall"]
    hosts = table.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))

    def smooth(n: str, bad: str, above: Column) -> Column:
        return (F.col(n) - F.col(bad) + PRIOR_WEIGHT * above) / (F.col(n) + PRIOR_WEIGHT)

    host_purity = smooth("host_n", "host_bad", F.lit(1.0 if overall is None else float(overall)))
    return table.join(hosts, "host").select(
        "host", "template", smooth("branch_n", "branch_bad", host_purity).alias("purity"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], key: str = "page_id", url: str = "url",
               bad: Column | None = None, min_purity: float = MIN_PURITY) -> DataFrame:
    """key, host, path, rule, verdict, template and purity of every row of pages.

    `bad` labels rows 1 or 0 (null: unlabelled). Without it, what the rules
    block or allow are the labelled examples, and the templates carry their
    judgement over to paths that no rule names. Repeated rows are judged alike.
    """
    host, path = url_parts(F.col(f"`{url}`"))
    base = pages.select(F.col(f"`{key}`").alias("key"), host.alias("host"), path.alias("path"),
                        (F.lit(None) if bad is None else bad).cast("int").alias("given"))
    found = base.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.when(F.col("found.verdict") == "block", 1).when(F.col("found.verdict") == "allow", 0)
    labelled = stored(path_templates(found.withColumn("bad", by_rule if bad is None else F.col("given"))),
                      "url-templates")
    purity = stored(template_purity(labelled), "template-purity")
    judged = labelled.join(small_side(purity, purity.count(), 256), ["host", "template"], "left")
    own = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return judged.select(
        F.col("key").alias(key), "host", "path", F.col("found.address").alias("rule"),
        F.coalesce("found.verdict", own).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), SITE_RULES)
