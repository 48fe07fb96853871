"""Text rules: failure-message patterns and key checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_pattern(message: Column) -> Column:
    """Reduce a failure message to its pattern.

    Keep the text before the first line break, replace every run of ASCII
    digits by ``#``, collapse white space to one space and trim the ends.
    Letter case is kept.
    """
    first_line = F.regexp_extract(message, r"^([^\r\n]*)", 1)
    digits = F.regexp_replace(first_line, r"[0-9]+", "#")
    spaced = F.regexp_replace(digits, r"\s+", " ")
    return F.trim(spaced)


def is_canonical_key(key: Column, length: int = 26) -> Column:
    """True when ``key`` is exactly ``length`` characters, each 0-9 or A-Z."""
    return key.rlike(r"\A[0-9A-Z]{%d}\z" % length)


def loose_key(key: Column) -> Column:
    """The key with trailing spaces removed and letters upper-cased."""
    return F.upper(F.rtrim(key))
