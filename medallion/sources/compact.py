"""Histories of full snapshots, stored with each distinct record only once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from medallion.operators.fingerprint import row_fingerprint


class ContentMismatch(RuntimeError):
    """A compact copy does not give back the rows it was made from."""


def compact_rows(rows: DataFrame, values: Sequence[str], lineage: Mapping[str, str]) -> DataFrame:
    """One row per distinct combination of ``values``, with all its ``occurrences``.

    ``lineage`` maps the columns that tell occurrences apart to their names in the
    list, which is sorted and keeps repeats. Nulls are equal to each other. Rows
    meet by a 128-bit fingerprint, so of every record a task sends its texts only
    once, however many snapshots hold it.
    """
    first, second = row_fingerprint(values)
    return rows.select(first.alias("_h1"), second.alias("_h2"), F.struct(*values).alias("_record"),
                       F.struct(*[F.col(c).alias(name) for c, name in lineage.items()]).alias("_seen")) \
        .groupBy("_h1", "_h2").agg(F.any_value("_record").alias("_record"), F.sort_array(F.collect_list("_seen")).alias("occurrences")) \
        .select("_record.*", "occurrences")


def expand_rows(compact: DataFrame, lineage: Mapping[str, str]) -> DataFrame:
    """The original rows: one per occurrence."""
    values = [c for c in compact.columns if c != "occurrences"]
    return compact.select(*values, F.explode("occurrences").alias("_seen")) \
        .select(*values, *[F.col(f"_seen.{name}").alias(c) for c, name in lineage.items()])


def require_same_rows(stored: DataFrame, original: DataFrame) -> None:
    """Raise :class:`ContentMismatch` unless both frames hold the same rows equally often.

    Compares the number of rows and two sums of row hashes, one narrow pass each.
    """
    def digest(df: DataFrame) -> tuple:
        hashes = row_fingerprint(original.columns)
        return tuple(df.agg(F.count("*"), *[F.sum(h.cast("decimal(20,0)")) for h in hashes]).first())

    found, wanted = digest(stored), digest(original)
    if found != wanted:
        raise ContentMismatch(f"{found[0]} rows come back from the compact copy of {wanted[0]} rows, or their values differ")
