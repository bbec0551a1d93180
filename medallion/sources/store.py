"""Append-only Parquet tables with one commit log.

Every write is an attempt: its rows go to folders of their own and count only
once the attempt's commit row is written. A job that stops in between leaves
nothing visible, and a rerun writes again without doubling. Nothing is ever
deleted or rewritten.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from medallion.sources.tables import history_scan

ATTEMPT = "_attempt"
LINEAGE = ("_load_id", "_row_id")
NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
MERGED = "WITH ('mergeSchema' = 'true', 'recursiveFileLookup' = '{}')"


def read_if_present(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame | None:
    """The Parquet files under ``path``, or None if there are none.

    Only a missing path counts as "nothing there"; any other failure is raised,
    so a storage error never looks like an empty table.
    """
    try:
        return spark.read.options(mergeSchema=True, recursiveFileLookup=recursive).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NO_FILES:
            return None
        raise


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parquet_sql(path: str) -> str:
    """SQL reading all columns of all files at or below ``path``."""
    return f"SELECT * FROM parquet.`{path}` {MERGED.format('true')}"


class CommittedTables:
    """Named Parquet tables under one root that grow by committed attempts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> DataFrame | None:
        """(_attempt, committed_at), one row per committed attempt."""
        return read_if_present(self.spark, f"{self.root}/_commits", recursive=True)

    def attempts(self) -> list[str]:
        """Committed attempts, oldest first."""
        commits = self.commits()
        return [] if commits is None else [r[ATTEMPT] for r in commits.orderBy("committed_at", ATTEMPT).collect()]

    def write(self, tables: Mapping[str, DataFrame], key: str | None = None,
              partition_by: Mapping[str, str] | None = None) -> str | None:
        """Write rows to each table and commit them together; returns the attempt.

        ``partition_by`` names, for some tables, a column that gets folders of its own.

        A ``key`` can be committed once: a second write with it does nothing and
        returns None. Looking it up does not depend on how many came before.
        """
        attempt = f"try-{uuid.uuid4().hex}"
        marker = f"{self.root}/_commits/{key or attempt}"
        if key and read_if_present(self.spark, marker) is not None:
            return None
        for name, rows in tables.items():
            folders = [partition_by[name]] if partition_by and name in partition_by else []
            rows.write.mode("errorifexists").partitionBy(*folders).parquet(f"{self.root}/{name}/{ATTEMPT}={attempt}")
        self.spark.createDataFrame([(attempt,)], f"{ATTEMPT} string").withColumn("committed_at", F.current_timestamp()) \
            .coalesce(1).write.mode("append").parquet(marker)
        return attempt

    def read(self, name: str) -> DataFrame | None:
        """All committed rows of a table with their ``_attempt``; None before the first write."""
        commits = self.commits()
        rows = None if commits is None else read_if_present(self.spark, f"{self.root}/{name}")
        return None if rows is None else rows.join(commits.select(ATTEMPT), ATTEMPT, "left_semi")


class LoadLog:
    """The load log: load_id, schema_name, status, inserted_at and
    schema_version_hash. This library adds one row per load, when it is complete."""

    def __init__(self, spark: SparkSession, root: str, base_paths: Sequence[str] = ()):
        self.spark, self.root, self.base_paths = spark, root.rstrip("/"), list(base_paths)

    def read(self) -> DataFrame:
        own = read_if_present(self.spark, self.root, recursive=True)
        if not self.base_paths:
            return own if own is not None else self._rows([], "", [])
        base = history_scan(self.spark, self.base_paths)
        return base if own is None else base.unionByName(own, allowMissingColumns=True)

    def completed(self) -> DataFrame:
        """(load_id) of every load with status 0."""
        return self.read().where("status = 0").select("load_id").distinct()

    def completed_loads(self) -> set[str]:
        """Ids of the completed loads; one per load, a small set."""
        return {r["load_id"] for r in self.completed().collect()}

    def _rows(self, loads: Iterable[str], schema_name: str, columns: Sequence[str]) -> DataFrame:
        return self.spark.createDataFrame(
            [(load, schema_name, 0, schema_version_hash(columns)) for load in loads],
            "load_id string, schema_name string, status bigint, schema_version_hash string") \
            .select("load_id", "schema_name", "status", F.current_timestamp().alias("inserted_at"), "schema_version_hash")

    def complete(self, loads: Iterable[str], schema_name: str, columns: Sequence[str]) -> None:
        """Mark loads completed; those that are already keep their row."""
        new = sorted(set(loads) - self.completed_loads())
        if new:
            self._rows(new, schema_name, columns).coalesce(1).write.mode("append").parquet(self.root)


class RawHistory:
    """The raw history: read-only base Parquet paths plus committed appends.

    Next to the appended ``rows`` it keeps the landed ``paths`` they came from
    and the ``rejected`` files and records with their reasons.
    """

    def __init__(self, spark: SparkSession, root: str, base_paths: Sequence[str] = ()):
        self.spark, self.base_paths = spark, list(base_paths)
        self.tables = CommittedTables(spark, root)

    def appended(self) -> DataFrame | None:
        """Rows that this library appended, with their ``_attempt``."""
        return self.tables.read("rows")

    def rejected(self) -> DataFrame | None:
        """Landed files and records that were not loaded, with path and reason."""
        return self.tables.read("rejected")

    def read(self) -> DataFrame:
        """The whole history; a column that some rows lack is null there."""
        parts = [history_scan(self.spark, self.base_paths)] if self.base_paths else []
        appended = self.appended()
        if appended is not None:
            parts.append(appended.drop(ATTEMPT))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
        return rows.select(*[quoted(c) for c in rows.columns if c not in LINEAGE], *[c for c in LINEAGE if c in rows.columns])

    def columns(self) -> list[str]:
        """All columns, value columns first; reads only schemas."""
        return self.read().columns

    def sql(self) -> str:
        """SQL text of :meth:`read` for a catalog view; its length does not grow with the appends."""
        columns, parts = self.columns(), []

        def select(path: str, present: Sequence[str], recursive: str) -> str:
            cols = [quoted(c) if c in present else f"CAST(NULL AS STRING) AS {quoted(c)}" for c in columns]
            return f"SELECT {', '.join(cols)} FROM parquet.`{path}` {MERGED.format(recursive)}"

        for path in self.base_paths:
            parts.append(select(path, history_scan(self.spark, path).columns, "true"))
        appended = self.appended()
        if appended is not None:
            parts.append(select(f"{self.tables.root}/rows", appended.columns, "false") +
                         f" WHERE {ATTEMPT} IN (SELECT {ATTEMPT} FROM parquet.`{self.tables.root}/_commits` {MERGED.format('true')})")
        return "\nUNION ALL\n".join(parts)


def schema_version_hash(columns: Sequence[str]) -> str:
    """A short, stable fingerprint of a raw column set."""
    digest = hashlib.sha256(",".join(sorted(columns)).encode()).digest()
    return base64.b32encode(digest).decode().lower()[:26]


def append_snapshot(history: RawHistory, log: LoadLog, rows: DataFrame, load_id: str, schema_name: str = "snapshot") -> None:
    """Append one stamped snapshot (rows carrying _load_id and _row_id) and mark its load completed.

    Refuses a load id that is already completed. A rerun after a stop between
    the two steps finds the rows in place and only marks the load.
    """
    if load_id in log.completed_loads():
        raise ValueError(f"load {load_id} is already completed")
    history.tables.write({"rows": rows}, key="load-" + hashlib.sha256(load_id.encode()).hexdigest())
    log.complete([load_id], schema_name, rows.columns)
