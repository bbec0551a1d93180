"""Column expressions built only from Spark's built-in functions."""

from medallion.functions.text import (
    canonicalize,
    normalize_tags,
    range_midpoint,
    split_compound,
    text_max_number,
    text_min_number,
    text_numbers,
    unicode_trim,
    whole_number_bounds,
)
from medallion.functions.rules import bucketize, tag_flag_any, tag_flag_rule

__all__ = [
    "bucketize",
    "canonicalize",
    "normalize_tags",
    "range_midpoint",
    "split_compound",
    "tag_flag_any",
    "tag_flag_rule",
    "text_max_number",
    "text_min_number",
    "text_numbers",
    "unicode_trim",
    "whole_number_bounds",
]
