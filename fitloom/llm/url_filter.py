"""URL filtering with explicit allow and block rules, falling back to trust scores from the host link graph."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.roles import quoted_col
from fitloom.llm.columns import lower_ascii, text_or_empty
from fitloom.llm.link_graph import KINDS, propagate_trust
from fitloom.operators.joins import lookup_join
from fitloom.runtime import materialise

URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor tag with an absolute or protocol-relative href.
LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Second-level labels that form a public suffix with a two-letter country code, such as co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        """The concatenated host and path. When several rules match, the longest name takes precedence."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_url_parts() -> dict[str, Column]:
    """Parse `url` into an ASCII-lowercased `host` and a `path`. Both are empty if `url` is null or has no `://`."""
    url = text_or_empty("url")
    return {
        "host": lower_ascii(F.regexp_extract(url, URL_PATTERN, 1)),
        "path": F.regexp_extract(url, URL_PATTERN, 2),
    }


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (null if none). Block rules win ties."""
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule.name), rule.allow))
    matches = [rule.fits(F.col("host"), F.col("path")) for rule in sorted_rules]
    null_string = F.lit(None).cast("string")
    names = (
        F.when(is_match, rule.name) for is_match, rule in zip(matches, sorted_rules)
    )
    verdicts = (
        F.when(is_match, "allow" if rule.allow else "block")
        for is_match, rule in zip(matches, sorted_rules)
    )
    return pages.withColumns(parse_url_parts()).withColumns(
        {
            "rule": F.coalesce(*names, null_string),
            "verdict": F.coalesce(*verdicts, null_string),
        }
    )


def extract_host_edges(pages: DataFrame) -> DataFrame:
    """Extract `source` and `target` hosts from the anchors in `html`. Relative links stay on-host and are skipped."""
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty("html"), F.lit(LINK_PATTERN), 1)
    )
    edges = pages.select(
        parse_url_parts()["host"].alias("source"), F.explode(targets).alias("target")
    )
    return edges.filter("source != ''").withColumn(
        "target", lower_ascii(F.col("target"))
    )


def build_domain_edges(
    pages: DataFrame, public_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Build bidirectional edges between each host and its parent domain, recursively up to the registered domain.

    Hosts under a domain have the same owner, so they share reputation even if no page links them. IP addresses, hosts
    with ports, top-level domains, REGISTRY_LABELS suffixes and any additional `public_suffixes` produce no edges.
    """
    hosts = pages.select(parse_url_parts()["host"].alias("host")).distinct()
    dns_hosts = hosts.filter(
        F.col("host").rlike(r"\A[^:@]{1,253}\z") & ~F.col("host").rlike(r"\.\d*\z")
    )
    num_labels = F.size(F.split("host", r"\."))
    levels = dns_hosts.filter(num_labels > 2).withColumn(
        "level", F.explode(F.sequence(F.lit(3), num_labels))
    )
    child, parent = (
        F.expr(f"substring_index(host, '.', {shift} - level)") for shift in (0, 1)
    )
    is_public = parent.rlike(
        rf"\A(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z"
    ) | parent.isin(*public_suffixes)
    parent_edges = levels.filter(~is_public).select(
        child.alias("source"), parent.alias("target")
    )
    return parent_edges.union(parent_edges.select("target", "source"))


def derive_seed_hosts(
    pages: DataFrame, rules: Sequence[UrlRule]
) -> tuple[DataFrame, DataFrame]:
    """Derive trusted and blocked seed hosts from the rules, for callers without their own seed lists.

    A host is blocked if the rules block most of its pages, and trusted if they allow at least one and block none.
    All other hosts are scored by the link graph.
    """
    labelled = apply_rules(pages.select("url"), rules).filter("host != ''")
    rates = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
        for verdict in ("allow", "block")
    )
    hosts = materialise(labelled.groupBy("host").agg(*rates))
    return hosts.filter("allow > 0 AND block = 0").select("host"), hosts.filter(
        "block > 0.5"
    ).select("host")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: tuple[DataFrame, DataFrame] | None = None,
    edges: DataFrame | None = None,
    threshold: float = 0.01,
    **propagation_kwargs: float,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` (`allow` or `block`) and the host's `trust` and `distrust` scores.

    If no rule matches, a page is blocked when its host's distrust exceeds its trust by more than `threshold`, so
    pages with no host, or whose host is unreachable from the seeds, are allowed. `seeds` holds the trusted and
    blocked hosts and defaults to `derive_seed_hosts`. `edges` defaults to the union of `extract_host_edges` and
    `build_domain_edges`. `propagation_kwargs` are passed to `propagate_trust`. `page_id` is not used.
    """
    edges = (
        extract_host_edges(pages).union(build_domain_edges(pages))
        if edges is None
        else edges
    )
    scores = materialise(
        propagate_trust(
            edges, *(seeds or derive_seed_hosts(pages, rules)), **propagation_kwargs
        )
    )
    labelled = apply_rules(pages, rules).drop(*KINDS)
    scored = lookup_join(labelled, scores, ["host"], "left").fillna(0.0, list(KINDS))
    graph_verdict = F.when(
        F.col("distrust") - F.col("trust") > threshold, "block"
    ).otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", graph_verdict)).select(
        *map(quoted_col, labelled.columns), *KINDS
    )
