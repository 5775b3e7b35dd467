"""Helpers for building synthetic text and DataFrames with edge cases and conflicting columns."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.operators.frames import literal_frame
from tests.support.plans import get_physical_plan

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "document _document id digest row size draw copies bucket token pattern lines start end node "
    "place label score count vector fingerprint said segments a.b"
).split()
ASCII_FOLDING = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    letters = ascii_lowercase + "éßж"
    word_chars = (rng.choices(letters, k=rng.randint(2, 8)) for _ in range(num_words))
    return " ".join(map("".join, word_chars))


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each of `positions` with `mark` followed by its index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_FOLDING))


def build_shingles(text: str | None, shingle_size: int) -> list[str]:
    words = split_words(text)
    num_shingles = max(len(words) - shingle_size + 1, min(len(words), 1))
    return [" ".join(words[i : i + shingle_size]) for i in range(num_shingles)]


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with `CONFLICTING_COLUMN_NAMES` as extra columns."""
    df = literal_frame(spark, rows, schema).repartition(3)
    extra_cols = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, list(rows), "doc_id bigint, text string")


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"extra"}


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
