"""Row fingerprints for comparing wide rows without shuffling their text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F


def null_mask(cols: Sequence[str]) -> Column:
    """A string with one character per column: 1 where the value is null."""
    return F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])


def row_fingerprint(cols: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the listed columns, null-aware.

    Spark's multi-column hashes skip nulls, so (null, "a") and ("a", null)
    would collide; hashing the null mask first separates them. The second
    hash starts from a different state, giving a 128-bit fingerprint whose
    accidental collision is negligible.
    """
    mask = null_mask(cols)
    values = [F.col(c) for c in cols]
    return (F.xxhash64(mask, *values), F.xxhash64(F.lit("second"), mask, *values))
