"""Allow or block URLs using a table of host and path patterns.

Each rule is indexed by one token that every matching URL must contain: its literal token that
appears in the fewest URLs. A URL looks up rules by its own tokens and evaluates only their regular
expressions, so millions of rules cost little more than a short list. Spark broadcasts the index if
it is small and otherwise joins on token, spreading skewed tokens such as `com` across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.steps import Materializer, materialize_result, written_steps
from somnolake.llm.texts import ascii_lower, or_empty
from somnolake.operators.spread import skew_aware_join

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = r"[A-Za-z0-9]+"
# A token next to a wildcard may be only a substring of the URL's token.
WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Every URL has this token, so it is the index key for rules with no literal token.
WILDCARD_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return all rows of `pages`, adding the `host` and `path` of `url`, a `rule` and a `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`. It is ASCII-lowercased and
    includes any port or user name. The path follows, up to `?` or `#`. Both are empty if the URL is
    null or has no `://`.

    A rule has a `verdict`, a `host` and a `path`. It matches that host and all its subdomains when
    its path is a prefix of the URL's. `*` is a wildcard, and an empty or null host or path matches
    everything. The longest matching rule applies, and block takes precedence on ties. If no rule
    matches, `rule` is null and the verdict is `default`. Verdicts other than allow and block raise
    an error.

    URLs of any length are matched in full. Duplicate rows are preserved, and empty input produces
    empty output. Other columns pass through, unless replaced by one of the four output columns.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(or_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    host_and_path = F.concat("host", "path")
    url_tokens = parsed.select(
        "host",
        "path",
        F.explode(_extract_tokens(host_and_path, TOKEN_PATTERN)).alias("token"),
    )
    precedence = F.struct(F.length("rule"), "verdict", "rule")

    with written_steps(pages.sparkSession) as materialize:
        rule_index = _build_rule_index(_compile_rules(rules), url_tokens, materialize)
        best_matches = materialize_result(
            skew_aware_join(
                url_tokens, rule_index, ["token"], apart_by=["host", "path"]
            )
            .filter(F.regexp_like(host_and_path, F.col("pattern")))
            .groupBy("host", "path")
            .agg(F.max(precedence).alias("best"))
            .select("host", "path", "best.rule", "best.verdict")
        )
    joined = skew_aware_join(
        parsed, best_matches.hint("shuffle_hash"), ["host", "path"], "left", ["url"]
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.lit([WILDCARD_TOKEN])
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return a row per rule and literal `token`, with the `rule` text, `verdict` and `pattern`."""

    def glob_to_regex(text: Column, wildcard: str) -> Column:
        escaped = F.regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")
        return F.regexp_replace(escaped, r"\*+", wildcard)

    host = ascii_lower(or_empty("host"))
    path = or_empty("path")
    host_glob = F.when(host == "", "*").otherwise(host)
    pattern = F.format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?![^/])%s",
        glob_to_regex(host_glob, "[^/]*"),
        glob_to_regex(path, ".*"),
    )
    invalid_verdict_error = F.raise_error(
        F.lit(f"a rule's verdict must be one of {VERDICTS}")
    )
    return rules.select(
        F.concat(host, path).alias("rule"),
        F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict"))
        .otherwise(invalid_verdict_error)
        .alias("verdict"),
        pattern.alias("pattern"),
        F.explode(
            _extract_tokens(F.format_string("%s/%s*", host, path), WHOLE_TOKEN_PATTERN)
        ).alias("token"),
    )


def _build_rule_index(
    rule_tokens: DataFrame, url_tokens: DataFrame, materialize: Materializer
) -> DataFrame:
    """Index each rule by its least frequent token, preferring the longer token on ties."""
    distinct_rule_tokens = rule_tokens.select("token").distinct()
    token_counts = (
        url_tokens.groupBy("token").count().join(distinct_rule_tokens, "token", "semi")
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return materialize(
        rule_tokens.join(materialize(token_counts), "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
