import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from pharmalake.llm.queries import page_verdicts
from pharmalake.llm.statements import SITE_VERDICTS_SQL
from pharmalake.llm.urls import (
    index_rules,
    match_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from pharmalake.sources.constants import constant_rows
from tests.comparison import describe_differences
from tests.llm.corpus import with_conflicting_columns


def build_rules(spark, sites=(), patterns=()):
    sites = compile_site_rules(
        constant_rows(spark, sites, "verdict string, host string, path string")
    )
    return sites.union(
        compile_pattern_rules(
            constant_rows(spark, patterns, "verdict string, pattern string")
        )
    )


def make_pages(spark, urls):
    return constant_rows(spark, list(enumerate(urls)), "page_id long, url string")


def get_verdicts(spark, urls, sites=(), patterns=()) -> list[tuple]:
    pages = with_conflicting_columns(
        make_pages(spark, urls), "host path rule token verdict"
    )
    verdicts = match_urls(
        pages, index_rules(build_rules(spark, sites, patterns), pages)
    )
    return [row[1:] for row in sorted(verdicts.collect())]


def test_site_rules_match_subdomains_and_prefer_longest_match(spark):
    sites = [
        ("allow", "org", "/"),
        ("block", "Example.org", "/en/1"),
        ("block", "a.test", None),
        ("block", None, "/"),
    ]
    expected = {
        "https://WWW.Example.ORG/en/123?x#y": (
            "www.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
            None,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow", None),
        "https://notexample.org/en/1": (
            "notexample.org",
            "/en/1",
            "org/",
            "allow",
            None,
        ),
        "https://example.org?u=http://a.org/": ("example.org", "", None, "allow", None),
        "http://x.net/example.org/en/1": (
            "x.net",
            "/example.org/en/1",
            None,
            "allow",
            None,
        ),
        "http://É.a.test": ("É.a.test", "", "a.test", "block", None),
        "http://a.test.net/"
        + "p/" * 50_000: ("a.test.net", "/" + "p/" * 50_000, None, "allow", None),
        **dict.fromkeys([None, "", "example.org/en/1"], ("", "", None, "block", None)),
    }
    assert get_verdicts(spark, expected, sites) == list(expected.values())


def test_site_rules_override_patterns_and_block_wins_ties(spark):
    patterns = [("allow", "/ads/"), ("block", "/ads/"), ("block", None)]
    actual = get_verdicts(
        spark,
        ["http://a.org/ads/", "http://a.net/ADS/"],
        [("allow", "org", "/")],
        patterns,
    )
    assert [row[2:] for row in actual] == [
        ("org/", "allow", None),
        (None, "block", "/ads/"),
    ]


def test_index_lookup_matches_brute_force_on_random_patterns(spark):
    rng = random.Random(7)
    paths = [
        "h/" + "".join(rng.choices("abC/.?=+", k=rng.randrange(14)))
        for _ in range(1500)
    ]
    patterns = {
        "".join(rng.choices("abc/.?=+*^", k=rng.randint(3, 7))) for _ in range(300)
    }
    wildcards = {"*": ".*", "^": "([^a-z0-9]|^|$)"}
    regexes = {
        text: re.compile("".join(wildcards.get(char, re.escape(char)) for char in text))
        for text in patterns
    }
    matches_per_path = (
        [text for text, regex in regexes.items() if regex.search(path.lower())]
        for path in paths
    )
    expected = [
        max(matches, key=lambda text: (len(text), text), default=None)
        for matches in matches_per_path
    ]
    actual = get_verdicts(
        spark,
        [f"http://{path}" for path in paths],
        patterns=[("block", text) for text in patterns],
    )
    assert [row[-1] for row in actual] == expected and len(set(expected)) > 50


def test_rules_are_indexed_by_rarest_complete_token(spark):
    pages = make_pages(spark, ["http://common.org/rare/", "http://common.org/x/"])
    rules = build_rules(
        spark,
        [("block", "common.org", "/rare/part")],
        [("block", "/common/ad*"), ("block", "ad")],
    )
    token_by_rule = {
        row.rule.text: row.token for row in index_rules(rules, pages).collect()
    }
    assert token_by_rule == {
        "common.org/rare/part": "rare",
        "/common/ad*": "common",
        "ad": "",
    }


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    pages = constant_rows(
        spark,
        [(1, "http://a.org/")] * 2 + [(None, "http://a.org/")],
        "page_id long, url string",
    )
    index = index_rules(build_rules(spark, [("block", "org", "/")] * 2), pages.limit(0))
    assert [row.verdict for row in match_urls(pages, index).collect()] == ["block"] * 3
    assert [
        row.verdict
        for row in match_urls(pages, index_rules(build_rules(spark), pages)).collect()
    ] == ["allow"] * 3
    assert not match_urls(pages.limit(0), index).collect()
    with pytest.raises(PySparkException, match="verdict must be"):
        index_rules(build_rules(spark, [("maybe", "org", "/")]), pages)


def test_page_verdicts_match_reference_sql(spark, small_dir, corpus_database):
    site_verdict = when(col("rule").isNotNull(), col("verdict"))
    actual = (
        page_verdicts(spark, small_dir)
        .withColumn("verdict", site_verdict)
        .drop("pattern")
    )
    assert not describe_differences(actual, corpus_database.sql(SITE_VERDICTS_SQL))
