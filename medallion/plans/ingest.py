"""Turning landed payloads into raw history rows.

Records are flattened generically: a top-level key becomes a text column,
and a key holding an object becomes ``parent__child`` columns. The set of
keys is discovered with a distributed distinct over the records; only that
short list of names reaches the driver.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from medallion.plans.breeds import LOAD_ID, RAW_VALUE_COLUMNS, ROW_ID
from medallion.sources.landing import explode_records, field_text, first_landing_per_path, landing_quarantine, parse_payload
from medallion.sources.store import ATTEMPT, LoadLog, RawHistory, quoted

SEP = "__"
FieldPath = tuple[str, ...]
# Keys that a JSON path can name; others are looked up in a map of the object, which takes longer.
PLAIN_KEY = re.compile("[A-Za-z0-9_]+")


def pending_files(files: DataFrame, history: RawHistory, log: LoadLog) -> DataFrame:
    """Landed files of loads that are not completed, without the paths the history already took."""
    files = files.join(log.completed(), "load_id", "left_anti")
    seen = history.tables.read("paths")
    return files if seen is None else files.join(seen.select("path"), "path", "left_anti")


def landed_records(files: DataFrame) -> DataFrame:
    """One row per record with load_id, path, record_index and the VARIANT
    record. A path counts once, and files that are not JSON arrays of objects
    are skipped."""
    return explode_records(parse_payload(first_landing_per_path(files)), ["load_id", "path"])


def _fields(record: Column) -> Column:
    """An object's keys and values as a map, which takes keys of any spelling; null for other values."""
    return F.try_variant_get(record, F.lit("$"), "map<string,variant>")


def discover_paths(records: DataFrame) -> list[FieldPath]:
    """Keys, and keys with a child key, that hold a value in at least one record."""
    entries = records.select(F.explode(_fields(F.col("record"))).alias("key", "value")) \
        .select("key", "value", F.schema_of_variant("value").alias("kind"))
    children = F.transform(F.map_keys(_fields(F.col("value"))), lambda child: F.array("key", child))
    found = entries.select(F.explode(
        F.when(F.col("kind").startswith("OBJECT"), children)
        .when(F.col("kind") != "VOID", F.array(F.array("key")))).alias("path"))
    return sorted(tuple(r["path"]) for r in found.distinct().collect())


def history_columns(existing: Sequence[str], paths: Sequence[FieldPath]) -> dict[str, FieldPath | None]:
    """Every value column of the history with the record path it reads, None if no record has it.

    Existing columns keep their order; new ones follow, sorted. Spark's column
    names ignore case, so a path whose name differs from another column only in
    case, or that another path has taken, gets a suffix made from the path. It
    is the same in every load.
    """
    known = [c for c in existing if c not in (LOAD_ID, ROW_ID)] or list(RAW_VALUE_COLUMNS)
    columns: dict[str, FieldPath | None] = dict.fromkeys(known)
    taken = {c.lower() for c in (*known, LOAD_ID, ROW_ID, ATTEMPT)}
    new: dict[str, FieldPath] = {}
    for path in sorted(paths, key=lambda p: (-len(p), p)):
        name = SEP.join(path)
        if name not in columns or columns[name] is not None:
            if not name or name.lower() in taken:
                name += SEP + hashlib.sha256("\0".join(path).encode()).hexdigest()[:8]
        if name in columns:
            columns[name] = path
        else:
            new[name] = path
            taken.add(name.lower())
    return columns | dict(sorted(new.items()))


def row_id(load_id: Column, path: Column, index: Column) -> Column:
    """A 14-character id of a raw row, stable across retries: a hash of the
    load, the landed path and the record's position in it."""
    digest = F.sha2(F.concat_ws("\u0000", load_id, path, index.cast("string")), 256)
    return F.substring(F.base64(F.unhex(digest)), 1, 14)


def flatten_records(records: DataFrame, columns: Mapping[str, FieldPath | None], keep: Sequence[str] = ()) -> DataFrame:
    """Raw history rows: every column as text, then _load_id and _row_id, then the columns to ``keep``."""

    def value(path: FieldPath | None) -> Column:
        if path is None:
            return F.lit(None).cast("string")
        if all(PLAIN_KEY.fullmatch(key) for key in path):
            return field_text("record", *path)
        found = F.col("record")
        for key in path:
            found = F.try_element_at(_fields(found), F.lit(key))
        return F.try_variant_get(found, F.lit("$"), "string")

    return records.select(*[value(path).alias(name) for name, path in columns.items()], F.col("load_id").alias(LOAD_ID),
                          row_id(F.col("load_id"), F.col("path"), F.col("record_index")).alias(ROW_ID), *keep)


def ingest(files: DataFrame, history: RawHistory, existing: Sequence[str]) -> list[str]:
    """Append the records of pending files to the history; returns its columns now.

    Rows, the paths they came from and the rejected files and records are
    committed together, so each path is taken once however often a job is
    stopped and run again. ``existing`` are the history's columns before.
    """
    records = landed_records(files)
    columns = history_columns(existing, discover_paths(records))
    history.tables.write({"rows": flatten_records(records, columns),
                          "paths": first_landing_per_path(files).select("path", "load_id"),
                          "rejected": landing_quarantine(files)})
    return [*columns, LOAD_ID, ROW_ID]
