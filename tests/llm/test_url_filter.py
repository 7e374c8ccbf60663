import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import queries
from tagtide.llm.tables import PAGES
from tagtide.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleIndex,
    filter_urls,
    pattern_rule,
    site_rule,
)
from tests.helpers import (
    connect_duckdb,
    make_df,
    in_order,
    collect_sorted_rows,
    write_table,
)

# Synthetic URLs mapped to their expected (host, path, rule, verdict, pattern).
CASES = {
    None: ("", "", None, ALLOW, None),
    "example.com/en/": ("", "", None, ALLOW, None),
    "http://A.Example.COM/en/x?q#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
        None,
    ),
    "http://www.example.com/en/": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
        None,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW, None),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW, None),
    "http://example.com?/en/": ("example.com", "", None, ALLOW, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, ALLOW, None),
    "://net/es/": ("net", "/es/", "net/es/", BLOCK, None),
    "http://É.org/?to=http://a.net/fr/": ("É.org", "/", None, ALLOW, None),
    "http://casino.com/": ("casino.com", "/", "com/", ALLOW, None),
    "http://my-casino.org": ("my-casino.org", "", None, BLOCK, "^casino^"),
    "http://roads.org/casino/": ("roads.org", "/casino/", None, ALLOW, None),
    "http://adult-education.org/": (
        "adult-education.org",
        "/",
        None,
        ALLOW,
        "^adult-education^",
    ),
    "http://a.org/Redirect?a\n&url=b": (
        "a.org",
        "/Redirect",
        None,
        BLOCK,
        "/redirect?*url=",
    ),
    f"http://a.org/?{'x' * 200_000}&PHPSESSID=1": (
        "a.org",
        "/",
        None,
        BLOCK,
        "^phpsessid=",
    ),
}


def test_url_filter_returns_expected_results(spark, tmp_path):
    data_dir = write_table(tmp_path, PAGES, list(enumerate(CASES)))
    expected = [(page_id, *result) for page_id, result in enumerate(CASES.values())]
    assert collect_sorted_rows(queries.url_verdicts(spark, data_dir)) == expected


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (sample_dir, write_table(tmp_path, PAGES, list(enumerate(CASES)))):
        with connect_duckdb(data_dir) as connection:
            expected = connection.sql(queries.get_query_sql("url_verdicts")).fetchall()
        assert collect_sorted_rows(queries.url_verdicts(spark, data_dir)) == in_order(
            expected
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("aB./*^", min_size=1, max_size=5), min_size=1, max_size=4),
    st.booleans(),
)
def test_rule_index_matches_linear_scan(patterns, host_only):
    rules = [pattern_rule(BLOCK, pattern, host_only) for pattern in patterns]
    rules += [site_rule(ALLOW, "a", "/b"), site_rule(BLOCK, "b.a", "")]
    index = RuleIndex(rules, {"a": 9})
    for url in map("".join, product("ab./", repeat=4)):
        matching_rules = [rule for rule in rules if re.search(rule.expression, url)]
        assert index.match(url) == max(
            matching_rules, key=lambda rule: rule.priority, default=None
        )


def test_candidate_rules_are_looked_up_by_rare_tokens():
    rules = [site_rule(BLOCK, f"www.site{k}.com", "/en/") for k in range(5000)]
    index = RuleIndex(rules, {"www": 900, "com": 800, "en": 700, "site7": 1})
    assert [index.rules[k] for k in index.candidates("www.site7.com/en/page")] == [
        rules[7]
    ]


def test_duplicate_rows_get_default_verdict_without_rules(spark):
    pages_df = make_df(spark, PAGES.schema, [(None, "http://a.org/")] * 2)
    assert (
        collect_sorted_rows(filter_urls(pages_df, [], BLOCK), "page_id", "verdict")
        == [(None, BLOCK)] * 2
    )
