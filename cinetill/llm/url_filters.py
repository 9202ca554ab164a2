"""URL allowlist and blocklist filtering in pure Spark SQL, including aliases of blocked URLs.

A blocklist alone misses mirrors whose canonical link points to a blocked page, and short links that
redirect to one. URLs are therefore grouped into connected components over redirects and canonical
links. One blocked URL blocks its whole group, except for URLs that a rule explicitly allows.

Rules are stored in a table and matched with equi-joins, which scales to millions of rules.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.llm import urls
from cinetill.llm.contraction import connected_components
from cinetill.plans.joins import lookup_join
from cinetill.plans.lineage import materialize

ALLOW, BLOCK = "allow", "block"

_RULES_SCHEMA = "array<struct<verdict: string, host: string, path: string>>"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a DataFrame from a small list of rules. Load large rule sets from a file instead."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules)).cast(
        _RULES_SCHEMA
    )
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page (``page_id, url, html``) against the rules (``verdict, host, path``).

    Aliases come from canonical links and meta refresh tags in the pages, and from the crawl's
    ``redirects`` (``url, target``). Alias chains may include URLs that were never fetched.

    Returns ``page_id, host, path, rule, verdict, alias_group, blocked_by``. A page that matches a
    ``rule`` gets that rule's verdict; see ``match_rules``. An unmatched page is blocked if a rule
    blocks any URL in its ``alias_group``, with ``blocked_by`` set to the lexicographically smallest
    such URL, and is allowed otherwise.

    URLs that are null or lack ``://`` are allowed, with an empty host and path and no rule or group.
    Null or malformed HTML yields no aliases, and HTML has no length limit. Null ids and duplicate
    rows are evaluated normally, extra columns are ignored, and empty input returns no rows.
    """
    url = F.col("url")
    alias_group = F.coalesce("component", "node").alias("alias_group")
    tags = urls.extract_alias_tags(F.col("html").cast("string")).alias("tags")
    parsed_df = materialize(pages.select("page_id", url.cast("string"), tags))
    aliases_df = urls.extract_declared_aliases(parsed_df)
    if redirects is not None:
        aliases_df = aliases_df.union(redirects.select("url", "target"))
    aliases_df = materialize(aliases_df)
    components_df = connected_components(
        aliases_df.select(urls.address(url), urls.address(F.col("target")))
    )

    def add_alias_group(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df.withColumn("node", urls.address(url)), components_df, "node", "left"
        )
        return joined_df.select(*df.columns, alias_group)

    # Also match the normalized URL, so that a port or ".." cannot be used to bypass a rule.
    all_urls_df = parsed_df.select(url).union(
        aliases_df.select(F.explode(F.array("url", "target")))
    )
    url_variants_df = all_urls_df.select(
        F.explode(F.array(url, urls.address(url))).alias("url")
    )
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    matches_df = materialize(match_rules(url_variants_df, rules).coalesce(parallelism))
    blocked_groups = add_alias_group(
        matches_df.filter(F.col("verdict") == BLOCK)
    ).groupBy("alias_group")
    blocked_groups = blocked_groups.agg(F.min(url).alias("blocked_by"))

    evaluated_df = add_alias_group(
        lookup_join(parsed_df.drop("tags"), matches_df, "url", "left")
    )
    blocked_by = F.when(F.col("rule").isNull(), F.col("blocked_by"))
    return lookup_join(evaluated_df, blocked_groups, "alias_group", "left").select(
        "page_id",
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(blocked_by.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        "alias_group",
        blocked_by.alias("blocked_by"),
    )


def match_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each distinct matched ``url``.

    Rule length is the combined length of host and path. Ties go to allow rules, then to the longer
    host. A null path matches every path. Rules with no host, or with a verdict other than "allow"
    or "block", are ignored.

    Each URL is first joined to the path prefix lengths used by its domains' rules, then looked up by
    its path truncated to each length. This avoids join fan-out on hosts with many rules.
    """
    rules = materialize(
        rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .groupBy(
            urls.host(F.concat(F.lit("://"), "host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allows"))
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths_df = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    url = F.col("url")
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth))
    )
    domains_df = (
        urls_df.select(url, urls.host(url).alias("host"), urls.path(url).alias("path"))
        .withColumn("depth", F.explode(depths))
        .selectExpr("url", "path", "substring_index(host, '.', -depth) as domain")
    )
    prefixes_df = (
        lookup_join(domains_df, prefix_lengths_df, "domain")
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("path"))
        .select(url, "domain", F.left("path", "length").alias("prefix"))
    )
    rule = F.concat("domain", "prefix").alias("rule")
    precedence = F.struct(F.length(rule), "allows", F.length("domain"), rule)
    matches_by_url = lookup_join(prefixes_df, rules, ["domain", "prefix"]).groupBy(url)
    verdict = F.when(F.col("best.allows"), ALLOW).otherwise(BLOCK).alias("verdict")
    return matches_by_url.agg(F.max(precedence).alias("best")).select(
        url, "best.rule", verdict
    )
