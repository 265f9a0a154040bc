"""Text rules for plan names and SIM numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ascii_lower(col: str | Column) -> Column:
    """Lower-case ASCII letters only; other characters, full-width ones included, stay."""
    return F.translate(_c(col), ASCII_UPPER, ASCII_LOWER)


def contains_ignoring_ascii_case(col: str | Column, text: str) -> Column:
    """True when ``col`` contains ``text`` ignoring ASCII letter case; null stays null."""
    needle = text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))
    return F.contains(ascii_lower(col), F.lit(needle))


def sim_key(name: str | Column) -> Column:
    """The SIM number as a long when the text is the exact decimal form of a long.

    A position report matches a subscription when the decimal text of its
    ``accessid`` equals ``primary_network_name``. Parsing the name once and
    keeping it only when it prints back to the same text gives the same
    matches ('007', ' 901…' and '' never match) while the large position
    table joins on its raw long column instead of formatting every row.
    """
    name = _c(name)
    parsed = name.try_cast("bigint")
    return F.when(parsed.cast("string") == name, parsed)


def is_fifteen_digits(name: str | Column) -> Column:
    """True when the text is exactly 15 ASCII digits; null for null."""
    return _c(name).rlike(r"\A[0-9]{15}\z")


def written_sim(name: str | Column) -> Column:
    """The 15 digits of a SIM number written by hand, or null if it is not one.

    White space around the number and leading zeros do not count.
    """
    digits = F.regexp_replace(_c(name), r"^\s*0*|\s+$", "")
    return F.when(is_fifteen_digits(digits), digits)
