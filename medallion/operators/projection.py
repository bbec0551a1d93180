"""Projections: nested paths, optional columns and flattening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DataType, StructType


def has_path(schema: StructType, path: str) -> bool:
    """True when a dotted path exists in the schema."""
    current: DataType = schema
    for part in path.split("."):
        if not isinstance(current, StructType) or part not in current.fieldNames():
            return False
        current = current[part].dataType
    return True


def project_paths(df: DataFrame, paths: Mapping[str, str], dtype: str = "string") -> DataFrame:
    """Pick, order and rename columns by dotted path; a missing path gives null."""
    cols = []
    for name, path in paths.items():
        if has_path(df.schema, path):
            cols.append(F.col(path).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def optional_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each listed column the frame lacks."""
    missing = [F.lit(None).cast(t).alias(c) for c, t in columns.items() if c not in df.columns]
    return df.select("*", *missing) if missing else df


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is non-null."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def flatten_nested(df: DataFrame, sep: str = "__") -> DataFrame:
    """Turn every struct leaf into a ``parent<sep>child`` column."""

    def walk(dtype: DataType, prefix: list[str]):
        if isinstance(dtype, StructType):
            for field in dtype.fields:
                yield from walk(field.dataType, prefix + [field.name])
        else:
            yield prefix

    cols = []
    for path in walk(df.schema, []):
        ref = F.col(".".join(f"`{p}`" for p in path))
        cols.append(ref.alias(sep.join(path)))
    return df.select(*cols)


def stamp_lineage(df: DataFrame, load_id: str, position: Sequence[str] = (),
                  load_col: str = "_load_id", row_col: str = "_row_id") -> DataFrame:
    """Add a load id and a 14-character row id that is stable under retries.

    The row id hashes the load id with ``position`` columns (such as a file
    path and a record index) when given, else with the row's content; equal
    rows without a position then get equal ids, as copies.
    """
    parts = [F.lit(load_id)] + ([F.col(c).cast("string") for c in position] if position
                                else [F.to_json(F.struct(*[F.col(c) for c in df.columns]))])
    digest = F.sha2(F.concat_ws("\u0000", *parts), 256)
    return df.select("*", F.lit(load_id).alias(load_col), F.substring(F.base64(F.unhex(digest)), 1, 14).alias(row_col))
