"""URL allowlist and blocklist filtering that also covers a blocked page's aliases.

Redirects and canonical links group addresses into connected components. Rules apply to the addresses they
match, and verdicts propagate to the rest of each component. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from riskloom.llm.components import connected_components
from riskloom.llm.urls import (
    extract_alias_targets,
    normalise_address,
    resolve_href,
    parse_address,
)
from riskloom.operators.joins import join_group_stats, join_aggregate
from riskloom.runtime import create_local_dataframe, materialize

ALLOW, BLOCK = "allow", "block"

# Maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``apply_url_rules`` from a short list of (verdict, host, path)."""
    return create_local_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign each page a ``verdict`` of ``allow`` or ``block``.

    ``pages`` has ``page_id``, ``url`` and optionally ``html``. ``rules`` has ``verdict``, ``host`` and
    ``path``, and may be of any size. ``redirects`` has the ``url`` and ``target`` recorded by a crawler.

    1. A rule matches its host and all subdomains by path prefix. The longest matching rule determines
       the verdict and is reported in ``rule``. On a tie, allow takes precedence.
    2. An unmatched page inherits from its aliases, crawled or not, and ``alias_rule`` reports their rule.
       It is blocked if any alias is blocked, unless another is explicitly allowed.
    3. All other pages are allowed.

    The result also has ``page_id``, ``url``, ``host`` and ``path``, with one row per input row regardless
    of id. A null URL or one without ``://`` has an empty host and path, no rule and no aliases. A null rule
    path is treated as empty; rules with no host or an invalid verdict never match. Other columns are
    ignored.
    """
    html = col("html") if "html" in pages.columns else lit("")
    url = col("url").cast("string")
    pages = materialize(
        pages.select(
            "page_id",
            url.alias("url"),
            parse_address(url).alias("node"),
            extract_alias_targets(html).alias("targets"),
        )
    )
    components = connected_components(_build_alias_edges(pages, redirects))
    matches = materialize(
        _match_longest_rules(
            pages.select("node").union(components.select("node")), rules
        )
    )

    allow_first_key = struct("decision.verdict", "decision.rule")
    alias_decisions = (
        components.join(matches, "node")
        .groupBy("component")
        .agg(F.min(allow_first_key).alias("alias"))
    )
    inherited = join_aggregate(components, alias_decisions, "component").select(
        "node", "alias"
    )
    # Attach direct and inherited decisions in one join, which Spark can split if pages are skewed by address.
    decisions = matches.join(inherited, "node", "full")
    return pages.join(decisions, "node", "left").select(
        "page_id",
        "url",
        "node.host",
        "node.path",
        "decision.rule",
        coalesce("decision.verdict", "alias.verdict", lit(ALLOW)).alias("verdict"),
        when(col("decision").isNull(), col("alias.rule")).alias("alias_rule"),
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Build edges between aliases from HTML tags, crawler redirects and URL normalisation."""
    links = pages.select("node", explode("targets").alias("href"))
    edges = links.select("node", resolve_href(col("href"), col("node")).alias("target"))
    if redirects is not None:
        edges = edges.union(
            redirects.select(parse_address(col("url")), parse_address(col("target")))
        )
    nodes = pages.select("node").union(edges.select(explode(array("node", "target"))))
    edges = edges.union(nodes.select("node", normalise_address(col("node"))))
    return edges.filter((col("node.host") != "") & (col("target.host") != ""))


def _match_longest_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matched address, with the ``decision`` of its longest matching rule.

    Addresses are joined on domain suffix, then on their path truncated to each rule prefix length for
    that domain. This avoids comparing an address with every rule for a host.
    """
    rules = (
        rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
        .select(
            "verdict",
            translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        )
        .distinct()
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    candidates = join_group_stats(
        nodes.withColumn("domain", explode(_domain_suffixes(col("node.host")))),
        prefix_lengths,
        ["domain"],
    ).withColumn("prefix", left("node.path", "length"))
    rule = concat("domain", "prefix")
    decision = struct(
        length(rule).alias("length"),
        (col("verdict") == ALLOW).alias("allows"),
        rule.alias("rule"),
        "verdict",
    )
    matches = join_group_stats(candidates, rules, ["domain", "prefix"])
    return matches.groupBy("node").agg(F.max(decision).alias("decision"))


def _domain_suffixes(host: Column) -> Column:
    """Return the host and all its parent domains."""
    n_labels = least(regexp_count(host, lit(r"\.")) + 1, lit(_MAX_LABELS))
    return transform(
        sequence(lit(1), n_labels),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
