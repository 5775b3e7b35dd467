"""Predefined patient matching queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from somnolake.matching.identity import resolve_identities
from somnolake.matching.names import duplicate_candidates
from somnolake.plans.star import read_staged


def patient_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient id pairs with the same birth date and names at most two edits apart."""
    return duplicate_candidates(read_staged(spark, data_dir, "patients"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each patient id to a person by transitive matches on birth date and contact details."""
    return resolve_identities(read_staged(spark, data_dir, "patients"))
