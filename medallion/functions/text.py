"""Parsing free text into numbers, tags and group labels.

All functions return ``Column`` expressions, so they run inside the JVM on
whole columns; none is a Python row-at-a-time parser.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, functions as F

# A number is a run of ASCII digits with an optional fractional part. Signs,
# units and labels around it are ignored, so "M: 25-30" gives 25 and 30.
NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Leading or trailing Unicode white space (tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def text_numbers(c: Column | str) -> Column:
    """Every number in the text, in order, as doubles (null text gives null)."""
    matches = F.regexp_extract_all(_col(c), F.lit(NUMBER_PATTERN), 0)
    return F.transform(matches, lambda x: x.try_cast("double"))


def text_min_number(c: Column | str) -> Column:
    """Smallest number in the text; null when there is none."""
    return F.array_min(text_numbers(c))


def text_max_number(c: Column | str) -> Column:
    """Largest number in the text; null when there is none."""
    return F.array_max(text_numbers(c))


def whole_number_bounds(c: Column | str) -> tuple[Column, Column]:
    """Smallest and largest number rounded half away from zero to bigint.

    A value too large for a bigint becomes null instead of failing.
    """
    numbers = text_numbers(c)
    return (F.round(F.array_min(numbers)).try_cast("bigint"),
            F.round(F.array_max(numbers)).try_cast("bigint"))


def range_midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Midpoint to one decimal, computed as round((lo + hi) / 2 * 10) / 10.

    Rounding the scaled value to a whole number makes ties round half away
    from zero the same way in every engine. Doubles avoid bigint overflow.
    """
    total = _col(lo).cast("double") + _col(hi).cast("double")
    return F.round(total / 2 * 10) / 10


def normalize_tags(c: Column | str, sep: str = ", ") -> Column:
    """Split a tag string into a list of lowercased, trimmed, distinct tags.

    The whole string is trimmed first, then split on ``sep`` exactly, so
    "a,b" stays one tag. First occurrences keep their order. Null gives an
    empty list, and "" gives [""].
    """
    pieces = F.split(unicode_trim(c), _regex_literal(sep))
    cleaned = F.transform(pieces, lambda t: unicode_trim(F.lower(t)))
    return F.coalesce(F.array_distinct(cleaned), F.array().cast("array<string>"))


# Separators of a compound group label: '&', '/', '|' or the word "and" in
# any case, where "and" has no ASCII letter, digit or underscore next to it.
COMPOUND_SEPARATORS = r"(?i)\s*(?:&|/|(?<![a-z0-9_])and(?![a-z0-9_]))\s*|\|"


def split_compound(c: Column | str, pattern: str = COMPOUND_SEPARATORS) -> Column:
    """Split a label naming several groups; empty pieces are kept."""
    return F.split(_col(c), pattern)


def canonicalize(token: Column | str, aliases: Mapping[str, str]) -> Column:
    """Trim a token, then map exact spelling variants to one canonical label."""
    trimmed = unicode_trim(token)
    result = None
    for variant, canonical in aliases.items():
        result = (F.when(trimmed == F.lit(variant), F.lit(canonical)) if result is None
                  else result.when(trimmed == F.lit(variant), F.lit(canonical)))
    return trimmed if result is None else result.otherwise(trimmed)


def canonical_tokens(c: Column | str, aliases: Mapping[str, str],
                     pattern: str = COMPOUND_SEPARATORS) -> Column:
    """Distinct canonical tokens of a compound label, in first-seen order."""
    return F.array_distinct(F.transform(split_compound(c, pattern),
                                        lambda t: canonicalize(t, aliases)))


def _regex_literal(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
