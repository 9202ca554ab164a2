"""Test URL verdicts against brute-force rule matching and alias graph traversal.

All hosts and pages in this module are synthetic.
"""

import re
from collections import defaultdict
from random import Random
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from cinetill.llm import contraction, queries, url_filters, urls
from cinetill.llm.url_filters import (
    ALLOW,
    BLOCK,
    Rule,
    match_rules,
    apply_url_rules,
    build_rule_table,
)
from tests.support import to_multiset, get_physical_plan, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
CONFLICTING_COLUMNS = (
    "host path rule verdict tags target node component alias_group blocked_by".split()
)


def split(url: str | None) -> tuple[str, str]:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    return host.translate(str.maketrans(ascii_uppercase, ascii_lowercase)), path


def find_most_specific_rule(url: str | None, rules) -> Rule | None:
    host, path = split(url)
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    return max(
        matching_rules,
        key=lambda r: (len(r.host + r.path), r.verdict == ALLOW, len(r.host)),
        default=None,
    )


def find_reachable_nodes(edges: list[tuple], start) -> frozenset:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    visited, frontier = {start}, {start}
    while (
        frontier := {neighbour for node in frontier for neighbour in neighbours[node]}
        - visited
    ):
        visited |= frontier
    return frozenset(visited)


def brute_force_verdicts(
    pages: list[tuple], edges: list[tuple], rules=queries.URL_RULES
) -> list[tuple]:
    def classify_url(url):
        if rule := find_most_specific_rule(url, rules):
            return rule.host + rule.path, rule.verdict
        alias_rules = [
            find_most_specific_rule(alias, rules)
            for alias in find_reachable_nodes(edges, url)
        ]
        return None, (
            BLOCK if any(r and r.verdict == BLOCK for r in alias_rules) else ALLOW
        )

    return [(page[0], *split(page[1]), *classify_url(page[1])) for page in pages]


def make_canonical_link_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head><body>Text</body></html>'


@pytest.fixture
def judge(spark, frame):
    def apply_rules(pages, redirects=(), rules=queries.URL_RULES):
        pages_df = (
            frame(PAGES_SCHEMA, pages)
            .repartition(3)
            .withColumns({name: F.lit(1) for name in CONFLICTING_COLUMNS})
        )
        redirects_df = frame("url string, target string", redirects)
        return apply_url_rules(pages_df, build_rule_table(spark, rules), redirects_df)

    return apply_rules


def test_report_matches_reference_on_sample_pages(spark, sample_shop):
    pages = spark.read.parquet(f"{sample_shop}/pages.parquet").collect()
    report_df = queries.url_verdicts(spark, sample_shop)
    assert report_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert to_multiset(report_df, *report_df.columns[:5]) == to_multiset(
        brute_force_verdicts(pages, [])
    )


def test_verdicts_match_reference_on_edge_cases(judge):
    edge_case_urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http:///en/",
            "mailto:a@example.com",
            "x://COM/",
        ),
        *("http://example.com", "http://example.com?/en/", "http://example.com#/en/"),
        *(
            "HTTP://WWW.Example.COM/en/",
            "http://a.www.example.com/en/x",
            "ftp://example.com/en/",
        ),
        *(
            "http://example.com/EN/",
            "http://notexample.com/en/",
            "http://example.com/en",
        ),
        *(
            "http://É.net/es/\n",
            "http://internet/es/",
            "http://a.org/?to=http://b.net/es/",
        ),
        *("http://.net/fr/", "http://" + "a." * 20_000 + "net/fr/" + "b/" * 20_000),
    ]
    pages = [(n, url, None) for n, url in enumerate(edge_case_urls)]
    pages += [
        (None, "http://a.net/es/", ""),
        (None, "http://a.net/es/", "<link " * 200_000),
    ] * 2
    result_df = judge(pages)
    assert to_multiset(result_df, *result_df.columns[:5]) == to_multiset(
        brute_force_verdicts(pages, [])
    )


def test_handles_empty_input_and_empty_rule_set(judge):
    assert judge([]).collect() == []
    assert to_multiset(
        judge([(1, "http://a.net/es/")], rules=[]), "verdict"
    ) == to_multiset([(ALLOW,)])


def test_blocks_propagate_through_chains_cycles_and_unfetched_urls(
    spark, judge, many_partitions
):
    rng = Random(4)
    hosts = [
        "a.org",
        "b.org",
        "c.org",
        "d.org",
        "e.org",
        "a.net",
        "example.com",
        "www.example.com",
    ]
    sample_urls = [
        f"https://{rng.choice(hosts)}/{rng.choice(['en', 'es'])}/{n}"
        for n in range(400)
    ]
    canonical_urls = {url: rng.choice(sample_urls) for url in sample_urls[:130]}
    redirects = [(rng.choice(sample_urls), rng.choice(sample_urls)) for _ in range(40)]
    pages = [
        (n, url, make_canonical_link_html(canonical_urls.get(url, "")))
        for n, url in enumerate(sample_urls[:300])
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts = judge(
            pages, [*redirects, (None, sample_urls[0]), (sample_urls[1], None)]
        ).collect()

    edges = [*canonical_urls.items(), *redirects]
    assert to_multiset(row[:5] for row in verdicts) == to_multiset(
        brute_force_verdicts(pages, edges)
    )
    blocked_by_alias = [row for row in verdicts if row.blocked_by]
    assert len(blocked_by_alias) > 20
    assert all(
        row.blocked_by in find_reachable_nodes(edges, sample_urls[row.page_id])
        for row in blocked_by_alias
    )


def test_explicit_allow_overrides_blocked_alias(judge):
    blocked_url = "https://a.net/es/"
    pages = [
        (1, "https://b.com/", make_canonical_link_html(blocked_url)),
        (2, "https://b.org/", make_canonical_link_html(blocked_url)),
    ]
    assert to_multiset(
        judge(pages), "page_id", "rule", "verdict", "blocked_by"
    ) == to_multiset([(1, "com/", ALLOW, None), (2, None, BLOCK, blocked_url)])


def test_only_canonical_and_refresh_tags_in_head_declare_aliases(judge):
    target_url = "https://a.net/es/1"
    alias_snippets = [
        f"<LINK href={target_url} REL=Canonical>",
        f"<link\nrel='alternate canonical'\nhref = ' {target_url} ' />",
        f'<meta http-equiv="refresh" content="0; URL=\'{target_url}\'">',
        f'<meta content="5;{target_url}" http-equiv=REFRESH>',
        '<base href="//a.net/es/"><link rel="canonical" href="1">',
        f'<script>"<body>"</script><!-- x --><link rel="canonical" href="{target_url}">',
    ]
    ignored_snippets = [
        f'<!-- <link rel="canonical" href="{target_url}"> -->',
        f"<script>'<link rel=canonical href={target_url}>'</script>",
        f'<body><link rel="canonical" href="{target_url}">',
        f'<link rel="stylesheet" title="canonical" href="{target_url}">',
        f'<link rel="canonical" data-href="{target_url}">',
        '<meta http-equiv="refresh" content="30">',
        f"<link rel=canonical href=\"javascript:open('{target_url}')\">",
    ]
    pages = [
        (n, f"https://b.org/{n}", html)
        for n, html in enumerate(alias_snippets + ignored_snippets)
    ]
    blocked_ids = {
        row.page_id for row in judge(pages).collect() if row.verdict == BLOCK
    }
    assert blocked_ids == set(range(len(alias_snippets)))


def test_block_applies_to_urls_with_same_normalized_address(judge):
    url_variants = [
        "http://b.org/x?id=1#top",
        "HTTPS://user@B.ORG.:443/y/../x?utm_source=feed&id=1",
        "http://a.net:80/es/",
        "http://a.net/en/../es/",
        "http://b.org/x?id=2",
        "http://b.org:8080/x?id=1",
    ]
    result_df = judge(
        list(enumerate(url_variants)), [("https://b.org/./x?id=1", "https://a.net/fr/")]
    )
    assert {row.page_id for row in result_df.collect() if row.verdict == BLOCK} == {
        0,
        1,
        2,
        3,
    }


def test_url_resolution_matches_urljoin(frame):
    base_urls = ["https://a.org", "https://a.org/b/c/d;p?q", "https://a.org/b/"]
    links = "g ./g g/ /g //g.org/ ?y g?y #s . ./ .. ../g ../../../g /../g g. .g g/../h".split()
    pairs = [(base, link) for base in base_urls for link in ["", *links]]
    address = urls.address(urls.resolve_url(F.col("link"), F.col("base")))
    resolved_df = frame("base string, link string", pairs).withColumn(
        "address", address
    )
    for base, link, actual in resolved_df.collect():
        expected = urljoin(base, link).partition("#")[0]
        assert actual == re.sub(r"(\.org)(\?|$)", r"\1/\2", expected)


def test_longest_matching_rule_wins_and_ties_prefer_allow(frame):
    rng = Random(2)

    def generate_host() -> str:
        return ".".join(rng.choices("ab", k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("x/", k=rng.randrange(4)))

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), generate_host(), generate_path())
        for _ in range(80)
    ]
    sample_urls = {f"http://{generate_host()}{generate_path()}" for _ in range(300)}
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
    ]
    rule_rows = [*rules, *invalid_rules, (BLOCK, "C", None)]
    rules_df = frame("verdict string, host string, path string", rule_rows)
    expected_rules = {
        url: find_most_specific_rule(url, rules) for url in sample_urls
    } | {"http://c": Rule(BLOCK, "c")}
    assert to_multiset(
        match_rules(frame("url string", zip(expected_rules)), rules_df)
    ) == to_multiset(
        (url, rule.host + rule.path, rule.verdict)
        for url, rule in expected_rules.items()
        if rule
    )


@pytest.mark.parametrize(
    ("links", "most_passes"),
    [
        ([(n, -1) for n in range(3000)] + [(5000, 5001)], 1),
        (
            [(n, (n + 1) % 200) for n in range(200)]
            + [(n, n + 1) for n in range(300, 500)],
            12,
        ),
    ],
)
def test_connected_components_converges_in_few_iterations(
    frame, monkeypatch, links, most_passes
):
    seeds, original_leaders = [], contraction._leaders
    monkeypatch.setattr(
        contraction,
        "_leaders",
        lambda df, seed: seeds.append(seed) or original_leaders(df, seed),
    )
    components = defaultdict(set)
    for node, component in contraction.connected_components(
        frame("a int, b int", links)
    ).collect():
        components[component].add(node)
    assert len(components) == 2 and len(seeds) <= most_passes
    assert all(
        members == find_reachable_nodes(links, component_id)
        for component_id, members in components.items()
    )


def test_plans_avoid_python_workers_and_cross_joins(spark, sample_shop, monkeypatch):
    plans = []
    for module in (url_filters, contraction):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df, original_materialize=module.materialize: plans.append(
                get_physical_plan(df)
            )
            or original_materialize(df),
        )
    plans.append(get_physical_plan(queries.url_verdicts(spark, sample_shop)))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
