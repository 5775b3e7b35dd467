"""Column expressions for words, shingles and document keys.

A word is a sequence of characters other than ASCII whitespace. Only A-Z are lowercased, so results
do not depend on the locale or Unicode version. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.operators.frames import unused_column_name
from somnolake.operators.spread import KeyDistribution

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = 2**63 - 1


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return F.regexp_count(or_empty(text), F.lit(WORD)).cast("bigint")


def lowercase_words(text: Column | str) -> Column:
    """Split the text into an array of words, lowercasing ASCII letters."""
    spaces = " " * len(WHITE_SPACE)
    normalized = F.translate(
        or_empty(text), ascii_uppercase + WHITE_SPACE, ascii_lowercase + spaces
    )
    return F.array_remove(F.split(normalized, " "), "")


def word_ngrams(words: Column, length: int) -> Column:
    """Return each n-gram of `length` words as a struct.

    A shorter input yields one n-gram, and an empty input yields none. `words` is evaluated several
    times, so pass a column rather than an expensive expression.
    """
    num_words = F.array_size(words)
    num_ngrams = F.greatest(num_words - length + 1, F.least(num_words, F.lit(1)))
    return F.arrays_zip(*(F.slice(words, i + 1, num_ngrams) for i in range(length)))


def shingle(ngram: Column, length: int) -> Column:
    """Join one n-gram from `word_ngrams` into a space-separated string."""
    return F.concat_ws(" ", *(ngram[str(i)] for i in range(length)))


def document_key() -> Column:
    """Build the key that identifies and orders documents: a struct of `id` and the text's `digest`.

    Rows with the same `doc_id` and `text` are one document. Rows that share only an id are distinct
    documents in an arbitrary but deterministic order. Documents with a null id sort last.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("digest"))


def doc_id_from_key(document: Column | str) -> Column:
    """Extract the `doc_id` from a `document_key`."""
    key = F.col(document) if isinstance(document, str) else document
    return F.when(key["id"] != NULL_ID_SENTINEL, key["id"])


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` (one row per `document` key) to `docs`, replacing same-named columns.

    Results grow with the corpus, so they are never broadcast. They are small relative to the texts,
    though, so a shuffle hash join is used to avoid sorting the texts. Skewed keys, such as many
    copies of a document with a null id, are spread across multiple tasks.
    """
    join_key = unused_column_name(docs, "document")
    result_columns = [column for column in results.columns if column != "document"]
    results = results.withColumnRenamed("document", join_key).hint("shuffle_hash")
    keyed_docs = docs.drop(*result_columns).withColumn(join_key, document_key())
    # Check ids for skew first: no key is more frequent than its id, and ids are far cheaper to scan.
    distribution = KeyDistribution.find(docs, ["doc_id"])
    if distribution.hashes_by_parts:
        distribution = KeyDistribution.find(keyed_docs, [join_key])
    return distribution.join(keyed_docs, results, [join_key], "left").drop(join_key)


def map_retained_spans(
    removed_spans: Column, size: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(start, length)` to each span outside the sorted, disjoint `removed_spans`."""
    starts = F.concat(F.array(F.lit(0)), removed_spans["end"])
    ends = F.concat(removed_spans["start"], F.array(size))
    return F.zip_with(starts, ends, lambda start, end: func(start, end - start))
