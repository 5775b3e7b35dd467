"""String normalization, name formatting, surrogate keys and contact hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain `lower` would depend on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def upper_case(text: Column | str) -> Column:
    """Uppercase text using Unicode rules, regardless of the JVM locale."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def folded(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces. Tabs and line breaks are preserved."""
    return lower_case(F.trim(text))


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def surrogate_key(natural_id: Column | str) -> Column:
    """Hash a natural key with MD5, so surrogate keys are stable across builds."""
    return F.md5(natural_id)


def email_hash(email: Column | str) -> Column:
    """Return the SHA-256 hash of a trimmed, lowercased email address."""
    return F.sha2(folded(email), 256)


def phone_hash(phone: Column | str) -> Column:
    """Return the SHA-256 hash of a phone number's digits, ignoring formatting."""
    return F.sha2(extract_digits(phone), 256)
