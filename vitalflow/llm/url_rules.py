"""URL filters that follow redirects: a decision about one address holds for its aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.components import connected_components
from vitalflow.llm.corpus import staged
from vitalflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the host's end up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def requested_path(url: Column) -> Column:
    """The path that a server is asked for: an empty one is the root."""
    return F.when(url_path(url) == "", "/").otherwise(url_path(url))


def url_address(url: Column) -> Column:
    """The address that a server sees, whatever the scheme or fragment; null without a host."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), requested_path(url), query))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct ``rule, verdict`` of the longest rule whose host and path prefix fit, else null."""
    found = None
    for verdict, rule_host, prefix in sorted(rules, key=lambda rule: -len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(prefix)
        value = F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found if found is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Addresses that pages name as their canonical link or redirect to: ``address, alias``."""
    marked = pages.where(F.col("html").rlike("(?i)canonical|refresh") & url_address(F.col("url")).isNotNull())
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))
    tag = F.col("tag")
    link = F.when(
        tag.rlike(r"(?is)^<link\b.*\brel\s*=\s*[\"']?[^\"'>]*\bcanonical\b"),
        F.regexp_extract("tag", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
    ).when(
        tag.rlike(r"(?is)^<meta\b.*\bhttp-equiv\s*=\s*[\"']?refresh\b"),
        F.regexp_extract("tag", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    target = F.replace("link", F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("http://"), url_host(F.col("url")))
    absolute = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, requested_path(F.col("url")), target))
        .when(target.startswith("#"), F.col("url"))
        .otherwise(F.concat(site, F.regexp_replace(requested_path(F.col("url")), "[^/]*$", ""), target))
    )
    return (
        marked.select("url", F.explode(tags).alias("tag"))
        .select("url", link.alias("link"))
        .where("link != ''")
        .select(url_address(F.col("url")).alias("address"), absolute.alias("alias"))
    )


def judge_urls(pages: DataFrame, aliases: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``aliases`` holds ``address, alias`` pairs of redirects and canonical links. The longest
    fitting rule decides about a page. Without one, the addresses that it is linked with in
    either direction, over any number of steps, decide: allow if a rule allows any of them,
    else block if a rule blocks any, else allow. A null url has an empty host and path.
    """
    edges = staged(
        aliases.select("address", url_address(F.col("alias")).alias("alias"))
        .where("address IS NOT NULL AND alias IS NOT NULL")
        .distinct()
        .select("address", "alias", F.xxhash64("address").alias("a"), F.xxhash64("alias").alias("b")),
        "aliases",
    )
    roots = connected_components(edges, "a", "b")
    linked = edges.select(F.col("a").alias("node"), F.col("address")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("alias").alias("address"))
    )
    as_url = F.concat(F.lit("//://"), "address")
    known = linked.distinct().join(roots, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        matching_rule(url_host(as_url), url_path(as_url), rules)["verdict"].alias("verdict"),
    )
    # "allow" comes before "block".
    groups = known.groupBy("root").agg(F.min("verdict").alias("inherited")).where("inherited IS NOT NULL")
    inherited = known.select("node", "root").distinct().join(groups, "root").select("node", "inherited")
    judged = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.xxhash64(url_address(F.col("url"))).alias("node"),
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return judged.join(staged(inherited, "inherited-verdicts"), "node", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit(ALLOW)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each web page may be used, by rules and by the redirects and links between pages."""
    pages = read_table(spark, sf_dir, "pages")
    return judge_urls(pages, declared_aliases(pages))
