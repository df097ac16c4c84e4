"""Test URL rules against hand-written cases and trust propagation against a linear solve. All hosts are synthetic."""

import random
from urllib.parse import urlsplit

import numpy as np
import pytest

from fitloom.llm import link_graph
from fitloom.llm.link_graph import propagate_trust
from fitloom.llm.queries import URL_RULES, url_verdicts
from fitloom.llm.url_filter import (
    apply_rules,
    build_domain_edges,
    extract_host_edges,
    classify_urls,
)
from fitloom.operators import joins
from fitloom.runtime import create_small_dataframe
from tests.llm import corpora
from tests.llm.corpora import assert_rows_equal
from tests.support.frames import to_pandas, table


def create_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return create_small_dataframe(
        spark, rows_with_ids, "page_id long, url string, html string"
    )


def reference_page_rank(edges, seeds, num_nodes, damping):
    restart = np.isin(range(num_nodes), seeds) / len(seeds)
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        transitions[target, source] = source != target
    transitions[:, ~transitions.any(axis=0)] = restart[:, None]
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transitions / transitions.sum(axis=0),
        (1 - damping) * restart,
    ) * len(seeds)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.NET/en/Page?x=/1#y": (
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://org/fr/": ("example.net", "", None, None),
        "x://org/fr/\n#": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://É.internet/": ("É.internet", "/", None, None),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        create_pages_df(spark, [(url, None) for url in expected]), URL_RULES
    )
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"),
        [(url, *rest) for url, rest in expected.items()],
    )


def test_extracts_edges_only_from_anchors_with_a_host(spark):
    html = """<A class=x HREF='HTTP://B.test/x'> <a href="/local"> <a href=//c.test> <a data-href="//d.test">"""
    edges_df = extract_host_edges(
        create_pages_df(spark, [("http://a.test/", html), (None, html)])
    )
    assert_rows_equal(edges_df, [("a.test", "b.test"), ("a.test", "c.test")])


def test_scores_match_reference_page_rank_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(link_graph, "PART_EDGES", 7)
    rng, num_nodes = random.Random(9), 40
    edges = [(rng.randrange(30), rng.randrange(num_nodes)) for _ in range(70)] + [
        (0, target) for target in range(num_nodes)
    ]
    edges_df = create_small_dataframe(
        spark,
        [(str(a), str(b)) for a, b in edges * 2] + [(None, "1")],
        "source string, target string",
    )
    trusted_df, blocked_df = (
        create_small_dataframe(spark, zip(hosts), "host string")
        for hosts in (["0", "0", "1"], ["35", None])
    )
    scores = np.zeros((num_nodes, 2))
    for host, *values in propagate_trust(
        edges_df, trusted_df, blocked_df, damping=0.4, tolerance=1e-3
    ).collect():
        scores[int(host)] = values
    assert scores[:, 0] == pytest.approx(
        reference_page_rank(edges, [0, 1], num_nodes, 0.4), abs=2e-3
    )
    assert scores[:, 1] == pytest.approx(
        reference_page_rank([edge[::-1] for edge in edges], [35], num_nodes, 0.4),
        abs=2e-3,
    )


def test_hosts_are_penalized_for_outbound_links_and_rules_take_precedence(spark):
    def make_links(*hosts):
        return "".join(f'<a href="http://{host}/">' for host in hosts)

    verdicts = {
        ("http://spam.net/", make_links("victim.test")): "block",
        ("http://farm.test/", make_links("spam.net")): "block",
        ("http://feeder.test/", make_links("farm.test")): "block",
        ("http://victim.test/", None): "allow",
        ("http://good.org/fr/", make_links("press.test")): "allow",
        ("http://press.test/", make_links("spam.net")): "allow",
        ("http://example.com/de/", ""): "block",
        ("http://example.com/en/", "<a " * 50_000): "allow",
        ("http://best-casino24.test/", ""): "allow",
        (None, None): "allow",
    }
    classified_df = classify_urls(create_pages_df(spark, [*verdicts] * 2), URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "verdict"),
        [(url, verdict) for (url, _), verdict in verdicts.items()] * 2,
    )


def test_isolated_seeds_do_not_stop_propagation_early(spark):
    chain = [
        ("http://feeder.test/", '<a href="//farm.test">'),
        ("http://farm.test/", '<a href="//spam0.net">'),
    ]
    seeds = [(f"http://spam{i}.net/", None) for i in range(3_000)]
    feeder = (
        classify_urls(create_pages_df(spark, chain + seeds), URL_RULES)
        .where("host = 'feeder.test'")
        .first()
    )
    assert (feeder.verdict, feeder.distrust) == (
        "block",
        pytest.approx(0.85**2 * 3_000 / (3_000 + 0.85 + 0.85**2)),
    )


def test_cycle_with_many_seeds_converges_within_tolerance(spark):
    edges, num_nodes = [(0, 1), (1, 2), (2, 1)], 500
    edges_df = create_small_dataframe(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds = [0, *range(3, num_nodes)]
    trusted_df = create_small_dataframe(spark, zip(map(str, seeds)), "host string")
    scores_df = propagate_trust(
        edges_df, trusted_df, trusted_df.limit(0), damping=0.6, tolerance=0.02
    )
    trust = [
        row.trust for row in sorted(scores_df.collect(), key=lambda row: int(row.host))
    ]
    assert trust == pytest.approx(
        reference_page_rank(edges, seeds, num_nodes, 0.6), abs=0.02
    )


@pytest.mark.usefixtures("scattered")
def test_small_graph_state_uses_one_partition_despite_many_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 23)
    original_advance = link_graph._advance
    partition_counts = []

    def spy_advance(*args):
        state_df = original_advance(*args)
        partition_counts.append(state_df.rdd.getNumPartitions())
        return state_df

    monkeypatch.setattr(link_graph, "_advance", spy_advance)
    edges_df = create_small_dataframe(
        spark, [("0", "1"), ("1", "2")], "source string, target string"
    )
    trusted_df = create_small_dataframe(spark, [("0",)], "host string")
    scores = sorted(
        propagate_trust(
            edges_df, trusted_df, trusted_df.limit(0), damping=0.5
        ).collect()
    )
    assert [row.trust for row in scores] == pytest.approx(
        reference_page_rank([(0, 1), (1, 2)], [0], 3, 0.5)
    )
    assert set(partition_counts) == {1}


def test_graph_too_large_for_one_task_matches_reference_page_rank(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "TASK_ROWS", 0)
    monkeypatch.setattr(link_graph, "PART_EDGES", 3)
    edges = [(0, target) for target in range(1, 9)] + [(1, 9), (2, 9)]
    edges_df = create_small_dataframe(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    trusted_df = create_small_dataframe(spark, [("0",)], "host string")
    scores = sorted(
        propagate_trust(
            edges_df, trusted_df, trusted_df.limit(0), damping=0.5
        ).collect()
    )
    assert [row.trust for row in scores] == pytest.approx(
        reference_page_rank(edges, [0], 10, 0.5)
    )


def test_handles_empty_input_and_column_name_collisions(spark):
    assert classify_urls(create_pages_df(spark, [])).count() == 0
    corpora.assert_columns_preserved(
        classify_urls(
            corpora.with_clashing_columns(create_pages_df(spark, [("a://b", "")]))
        ),
        set(),
    )


def test_domain_edges_link_parent_domains_but_skip_public_suffixes_and_ip_addresses(
    spark,
):
    hosts = [
        "a.b.site.test",
        "x.shop.co.uk",
        "me.pages.test",
        "10.0.0.1",
        "a.b.test:80",
        "a.b.test.",
        "site.test",
        "",
    ]
    edges_df = build_domain_edges(
        create_pages_df(spark, [(f"http://{host}/", None) for host in hosts]),
        ["pages.test"],
    )
    parent_edges = [
        ("a.b.site.test", "b.site.test"),
        ("b.site.test", "site.test"),
        ("x.shop.co.uk", "shop.co.uk"),
    ]
    assert_rows_equal(edges_df, [*parent_edges, *(edge[::-1] for edge in parent_edges)])


def test_blocks_host_when_enough_sibling_hosts_are_blocked(spark):
    urls = [f"http://{i}.example.com/{'de' if i < 3 else 'en'}/" for i in range(6)]
    classified_df = classify_urls(
        create_pages_df(spark, [(url, None) for url in urls]),
        URL_RULES,
        damping=0.5,
        tolerance=0.2,
    )
    assert (
        classified_df.where(
            "rule IS NULL AND verdict = 'block' AND distrust BETWEEN 0.01 AND 0.5"
        ).count()
        == 3
    )


def test_url_verdicts_query_matches_rules_and_reference_page_rank(spark, medium):
    result = to_pandas(url_verdicts(spark, medium)).merge(table(medium, "pages"))
    for row in result.itertuples():
        parts = urlsplit(row.url)
        host_rules = [
            rule for rule in URL_RULES if f".{parts.hostname}".endswith(f".{rule.host}")
        ]
        longest_match = max(
            (rule.name for rule in host_rules if parts.path.startswith(rule.path)),
            key=len,
            default=None,
        )
        assert (row.host, row.path, row.rule) == (
            parts.hostname,
            parts.path,
            longest_match,
        )

    domains = sorted(
        {
            host.split(".", level)[-1]
            for host in result.host
            for level in range(host.count("."))
        }
    )
    edges = [
        (i, domains.index(domain.split(".", 1)[1]))
        for i, domain in enumerate(domains)
        if domain.count(".") > 1
    ]
    edges, node_ids = edges + [edge[::-1] for edge in edges], result.host.map(
        domains.index
    )
    rule_verdicts = result.verdict.where(result.rule.notna())
    allow_rate, block_rate = (
        (rule_verdicts == verdict).groupby(node_ids).mean()
        for verdict in ("allow", "block")
    )
    seeds = (
        allow_rate.index[(allow_rate > 0) & (block_rate == 0)],
        block_rate.index[block_rate > 0.5],
    )
    trust, distrust = (
        reference_page_rank(edges, seed_ids, len(domains), 0.5)[node_ids]
        for seed_ids in seeds
    )
    assert [*result.trust, *result.distrust] == pytest.approx(
        [*trust, *distrust], abs=1e-3
    )
    unmatched = result[result.rule.isna()]
    assert list(unmatched.verdict == "block") == list(
        unmatched.distrust - unmatched.trust > 0.01
    )
    assert (
        (unmatched.trust + unmatched.distrust)[~node_ids.isin(seeds[0].union(seeds[1]))]
        .gt(0)
        .any()
    )
