"""Shared text rules: what counts as white space and as a word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return part words; everything else is in a word.
SPACE = r"[\x20\x09-\x0D]"


def document_key(id_col: str, text: str) -> Column:
    """Tells documents apart by id and text, also where ids repeat or are missing; those without an id come last."""
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("text"))


def words(text: Column) -> Column:
    """The words of ``text`` in order; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def matches(text: Column, character: str) -> Column:
    """How many characters of ``text`` match the single-character pattern ``character``."""
    return F.size(F.split(text, character)) - 1
