import itertools

import pyarrow.parquet as pq
import pytest

from quarterlens.llm import queries
from quarterlens.llm.url_filters import (
    apply_url_rules,
    compile_pattern_rules,
    build_rule_index,
    compile_site_rules,
)
from tests.llm import corpus
from tests.llm.corpus import create_documents_df
from tests.support import collect_dicts

# Synthetic hosts and URL suffixes.
HOSTS = "com WWW.Example.COM a.www.example.com notexample.com example.com:80".split()
HOSTS += ["x.net", "xnet", "É.net"]
HOSTS += [
    "",
    "casino.org",
    "occasinot.org",
    "ads-tracker.org",
    "u@example.com",
    "a\n.com",
]
URL_SUFFIXES = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/es/1?x#y",
    "?/en/",
    "#/fr/",
    "/ads/x/Banner",
    "/a.com/",
]


@pytest.fixture(scope="module")
def rules(spark):
    sites = [
        ("block", "A.org", None),
        ("allow", "a.org", "/pub"),
        ("allow", "tie.org", "/"),
        ("block", "tie.org", "/"),
        ("block", "tie.org", "/"),
        ("block", "c.org", "/(x)+*"),
        ("block", None, "/"),
        (None, "b.org", "/"),
    ]
    patterns = [
        ("block", "*track*"),
        ("block", "/ads/*.gif"),
        ("block", None),
        ("block", ""),
    ]
    site_rules_df = compile_site_rules(
        spark.createDataFrame(sites, "verdict string, host string, path string")
    )
    return site_rules_df.union(
        compile_pattern_rules(spark.createDataFrame(patterns, ["verdict", "pattern"]))
    )


def test_edge_case_rules_and_urls(spark, rules):
    expected = {
        "http://www.a.org": ("a.org", "block"),
        "http://a.organic.com/": (None, "allow"),
        "http://a.org/public/tracker": ("a.org/pub", "allow"),
        "http://tie.org/": ("tie.org/", "block"),
        "http://c.org/(x)+*y": ("c.org/(x)+*", "block"),
        "http://c.org/xx": (None, "allow"),
        "http://b.org/soundTRACKs": ("*track*", "block"),
        "http://b.org/ads/track.gif": ("/ads/*.gif", "block"),
        "http://b.org/ads/x.gifted": (None, "allow"),
        "http://b.org/" + "long/" * 50_000: (None, "allow"),
        "a.org/track": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    output_cols = ("host", "path", "rule", "rule_kind", "verdict")
    pages_df = create_documents_df(
        spark, [(None, url) for url in expected] * 2, "page_id", "url"
    )
    rows = collect_dicts(
        apply_url_rules(corpus.with_conflicting_columns(pages_df, *output_cols), rules)
    )
    assert len(rows) == 2 * len(expected)
    assert {row["url"]: (row["rule"], row["verdict"]) for row in rows} == expected
    corpus.assert_passed_through(rows, *output_cols)


def test_rule_is_indexed_by_least_frequent_complete_token(spark, rules):
    tokens_df = spark.createDataFrame(
        zip(["", "", "", "org", "org", "a", "gif"]), ["token"]
    )
    token_by_rule = {
        row.rule: row.token for row in build_rule_index(rules, tokens_df).collect()
    }
    assert (
        token_by_rule["a.org/pub"],
        token_by_rule["/ads/*.gif"],
        token_by_rule["*track*"],
    ) == ("a", "ads", "")


def test_empty_pages_and_empty_rules(spark, rules):
    pages_df = create_documents_df(spark, [(1, "http://a.org/")], "page_id", "url")
    assert apply_url_rules(pages_df.limit(0), rules).collect() == []
    assert (
        apply_url_rules(pages_df, rules.limit(0), default="block").first().verdict
        == "block"
    )


def test_query_matches_reference_sql(spark, samples, tmp_path):
    urls = [
        f"https://{host}{suffix}"
        for host, suffix in itertools.product(HOSTS, URL_SUFFIXES)
    ]
    urls += [None, "", "example.com/en/", "a?b://x.net/fr/://y", urls[13]]
    pages = corpus.create_arrow_table(enumerate(urls), "page_id", "url")
    pq.write_table(pages, tmp_path / "pages.parquet")
    for data_dir in (samples, tmp_path):
        corpus.assert_matches_reference_sql(spark, queries.url_verdicts, data_dir)
