"""Tests that the token index matches brute-force rule evaluation. All URLs are synthetic."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import duckdb
import pytest

from somnolake.llm import queries
from somnolake.llm.url_rules import RULES_SCHEMA, apply_url_rules
from somnolake.operators.frames import literal_frame
from somnolake.plain_sql import load_sql
from tests.llm.support import assert_extra_columns_preserved, table
from tests.support.compare import assert_matches_sql


def judged(spark, urls, rules=queries.URL_RULES, **options):
    pages_df = table(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        pages_df, literal_frame(spark, rules, RULES_SCHEMA), **options
    ).collect()


def test_edge_case_urls(spark):
    long_path = "/es/" + "a/b-" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "HTTP://A.Example.COM/en/É#x": (
            "a.example.com",
            "/en/É",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
        "http://a.org/b.net/es/?c://d": ("a.org", "/b.net/es/", None, "allow"),
        "http://É\n.net/fr/\n": ("É\n.net", "/fr/\n", "net/fr/", "block"),
        f"http://net{long_path}": ("net", long_path, "net/es/", "block"),
    }
    rows = judged(spark, [*expected] * 2)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == 2 * len(expected)
    assert_extra_columns_preserved(rows)


def test_many_rules_with_wildcards(spark):
    rng = random.Random(4)

    def join_random_parts(parts, separator, min_parts):
        return separator.join(rng.choices(parts, k=rng.randint(min_parts, 3)))

    literals = ["a", "ab", "b", "c-a", "(b)"]
    patterns = ["a", "ab", "b", "c-a", "(b)", "a*", "*"]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(patterns, ".", 2),
            "/" + join_random_parts(patterns, "/", 1),
        )
        for _ in range(150)
    ] + [("allow", None, "/ab/ab"), ("block", "b.b", None), ("allow", "*b", "/*a/*b/c")]
    urls = [
        f"http://{join_random_parts(literals, '.', 1)}/{join_random_parts(literals, '/', 0)}"
        for _ in range(400)
    ]

    rows = judged(spark, urls, rules, default="block")
    for row in rows:
        matching_rules = [
            (len(host + path), verdict, host + path)
            for verdict, host, path in ((v, h or "", p or "") for v, h, p in rules)
            if fnmatchcase(f".{row.host}", f"*.{host or '*'}")
            and fnmatchcase(row.path, f"{path}*")
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "block", None)
        )[1:], row.url
    assert len({row.rule for row in rows}) > 20


def test_empty_pages_or_rules(spark):
    assert judged(spark, []) == []
    assert [(row.rule, row.verdict) for row in judged(spark, ["x://a/"], [])] == [
        (None, "allow")
    ]


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="verdict must be"):
        judged(spark, ["x://a/"], [("deny", "a", "/")])


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.register(
        "pages", queries.read_table(spark, sample_dir, "pages").toArrow()
    )
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), connection, load_sql("url_verdicts")
    )
