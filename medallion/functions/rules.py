"""Rule expressions over tag lists and numeric ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def tag_flag_any(tags: Column | str, any_of: Sequence[str]) -> Column:
    """True when the tag list holds any of ``any_of``; never null."""
    return F.coalesce(F.arrays_overlap(_col(tags), _literal_array(any_of)), F.lit(False))


def tag_flag_rule(tags: Column | str, any_of: Sequence[str], none_of: Sequence[str] = (),
                  condition: Column | None = None) -> Column:
    """A wanted tag, no banned tag, and a condition where null counts as false."""
    out = tag_flag_any(tags, any_of)
    if none_of:
        out = out & ~tag_flag_any(tags, none_of)
    if condition is not None:
        out = out & F.coalesce(condition, F.lit(False))
    return out


def bucketize(c: Column | str, bounds: Sequence[float], labels: Sequence[str],
              null_label: str) -> Column:
    """Label upper-inclusive ranges: value <= bounds[i] gives labels[i].

    ``labels`` has one more entry than ``bounds``; the last is for values
    above every bound. Null gives ``null_label``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have exactly one more entry than bounds")
    value = _col(c)
    out = F.when(value.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        out = out.when(value <= F.lit(bound), F.lit(label))
    return out.otherwise(F.lit(labels[-1]))
