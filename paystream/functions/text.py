"""Text normalisation shared by comparisons and searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squash_whitespace(c: Column) -> Column:
    """Trim and collapse every run of whitespace to one space; null stays null."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def strip_control(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (spaces,
    tabs, newlines and other control characters)."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def tokens_lower(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits, joined by single
    spaces and padded with a space on each side, so that a phrase of whole
    tokens can be found with one ``contains``."""
    joined = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]+", " "))
    return F.concat(F.lit(" "), joined, F.lit(" "))
