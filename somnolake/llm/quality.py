"""An interpretable quality classifier: a short list of weighted rules over text statistics.

It is fitted on a bounded sample (see `rule_fitting`) and compiled into a column expression, so
scoring a corpus takes one scan with no shuffle or Python UDF. Scores depend only on the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.rule_fitting import Rule, holds, fit_lasso_logistic, propose_rules
from somnolake.llm.texts import WORD, let, or_empty

STATISTICS = (
    "words",
    "chars_per_word",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "vocabulary_growth",
    "distinct_line_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
)


@dataclass(frozen=True)
class RuleModel:
    """Models the log odds of good quality as `intercept` plus the weights of matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null text is treated as empty."""

        def compute_probability(statistics: Column) -> Column:
            terms = [
                F.when(_matches_rule(rule, statistics), weight).otherwise(0.0)
                for rule, weight in self.rules
            ]
            return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

        return let(text_statistics(text), compute_probability)

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in self.rules:
            conditions = (
                f"{STATISTICS[index]} {'>' if above else '<='} {threshold:.4g}"
                for index, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 5e-4,
    seed: int = 0,
) -> RuleModel:
    """Fit a model of `quality` (1 is good, 0 is bad) on at most `max_rows` labelled documents.

    The tables are joined on `doc_id`; only `text` and `quality` are otherwise used. Rows are
    sampled by a hash of the id, so reruns are reproducible. Null ids and labels are ignored, and
    multiple labels for one id are averaged. Unless both classes are present (so also for empty
    input), the model has no rules and predicts the smoothed positive rate for every text.
    """
    if l1_penalty <= 0:
        raise ValueError("the penalty must be positive")
    statistics, targets = _sample_training_data(docs, labels, max_rows, seed)
    has_label_variance = len(np.unique(targets)) > 1
    rules = (
        propose_rules(statistics, targets, num_trees, max_depth, seed)
        if has_label_variance
        else []
    )
    if not rules:
        return RuleModel(math.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    features = np.column_stack([holds(rule, statistics) for rule in rules])
    intercept, weights = fit_lasso_logistic(features, targets, l1_penalty)
    selected_rules = [
        (rule, float(weight))
        for rule, weight in zip(rules, weights, strict=True)
        if weight
    ]
    return RuleModel(
        intercept, tuple(sorted(selected_rules, key=lambda pair: -abs(pair[1])))
    )


def drop_low_quality(docs: DataFrame, model: RuleModel, min_score: float) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, with all columns unchanged.

    Rows are scored independently, whatever their length or id, so duplicates get the same outcome.
    """
    return docs.filter(model.score("text") >= min_score)


def text_statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` array for the full text. Ratios with a zero denominator are 0."""

    def compute_statistics(parts: Column) -> Column:
        def count_items(name: str) -> Column:
            return F.array_size(parts[name])

        def count_chars_excluding(pattern: str) -> Column:
            return F.length(F.regexp_replace(parts["marks"], pattern, ""))

        num_chars = parts["chars"]
        num_words = count_items("words")
        num_lines = count_items("lines")
        short_words = F.filter(parts["words"], lambda word: F.octet_length(word) <= 3)
        ratios = {
            "words": (num_words, F.lit(1)),
            "chars_per_word": (num_chars, num_words),
            "words_per_line": (num_words, num_lines),
            "short_word_share": (F.array_size(short_words), num_words),
            "distinct_word_share": (parts["distinct"], num_words),
            "vocabulary_growth": (F.log1p(parts["distinct"]), F.log1p(num_words)),
            "distinct_line_share": (
                F.array_size(F.array_distinct(parts["lines"])),
                num_lines,
            ),
            "upper_case_share": (count_chars_excluding(r"\P{Lu}+"), num_chars),
            "digit_share": (count_chars_excluding(r"\P{N}+"), num_chars),
            "symbol_share": (count_chars_excluding(r"[\p{L}\p{M}\p{N}.,]+"), num_chars),
            "stops_per_word": (count_chars_excluding(r"[^.,]+"), num_words),
        }
        quotients = (F.try_divide(*ratios[name]) for name in STATISTICS)
        return F.array(*(F.coalesce(quotient, F.lit(0.0)) for quotient in quotients))

    def extract_parts(words: Column) -> Column:
        return F.struct(
            words.alias("words"),
            F.array_size(F.array_distinct(words)).alias("distinct"),
            F.length(full_text).alias("chars"),
            F.array_remove(F.split(full_text, "\n"), "").alias("lines"),
            # Strip lowercase letters and whitespace (most of a text) so character counts are cheap.
            F.regexp_replace(full_text, r"[\p{Ll}\s]+", "").alias("marks"),
        )

    full_text = or_empty(text)
    return let(
        let(F.regexp_extract_all(full_text, F.lit(WORD), 0), extract_parts),
        compute_statistics,
    )


def _matches_rule(rule: Rule, statistics: Column) -> Column:
    result = F.lit(True)
    for index, above, threshold in rule:
        result &= (
            statistics[index] > threshold if above else statistics[index] <= threshold
        )
    return result


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's statistics and labels. Statistics are computed for sampled texts only."""
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics("text").alias("values"))
        .distinct()
        .orderBy(sample_hash, "doc_id", "values")
        .take(max_rows)
    )
    statistics = np.array([row["values"] for row in sample]).reshape(
        -1, len(STATISTICS)
    )
    return statistics, np.array([row["label"] for row in sample])
