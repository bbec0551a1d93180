"""Removal of lines that repeat across documents, against levelled runs of line hashes.

The store is a log-structured merge: every batch of documents adds one run of
(line hash, number of documents), sorted by hash; as soon as a level holds
``fanout`` runs, they are merged into one run of the next level. Whether a line
is common is then a merge join of the batch's sorted hashes with a few sorted
runs, however many batches came before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from medallion.session import scratch_folder
from medallion.sources.store import read_if_present

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ("_h1", "_h2")


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, its ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def _hashes(text: Column) -> Column:
    """Two independent 64-bit hashes of every line's key, so 128 bits tell lines apart."""
    return F.transform(F.split(text, "\n", -1), lambda line: F.when(
        F.length(line_key(line)) > 0,
        F.struct(F.xxhash64(line_key(line)).alias("_h1"), F.xxhash64(F.lit(1), line_key(line)).alias("_h2"))))


class LineRuns:
    """Levelled, sorted runs of line hashes with their document counts.

    Opening a folder that holds runs goes on with them, also in another session:
    next to the runs lies the list of those that count, and each load adds a new
    version of it as its last step. What a stopped job wrote before that is never
    read, so the load can be added again. One job at a time may add.
    """

    LISTED = "_version int, level int, place int, run string, batch int"

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.folder = (folder or scratch_folder(spark, "line-runs")).rstrip("/")
        # Per level, the folders of its runs, each with the batch that counts there (None: all rows).
        self.levels: list[list[tuple[str, int | None]]] = [[]]
        self.version = 0
        listed = read_if_present(spark, f"{self.folder}/levels")
        if listed is not None:
            self.version = listed.agg(F.max("_version")).first()[0]
            for row in listed.where(F.col("_version") == self.version).orderBy("level", "place").collect():
                self.levels += [[] for _ in range(len(self.levels), row["level"] + 1)]
                self.levels[row["level"]].append((row["run"], row["batch"]))

    def _write(self, counts: DataFrame, *batch: str) -> str:
        name = f"run-{uuid.uuid4().hex}"
        counts.sortWithinPartitions(*batch, *HASH).write.mode("errorifexists").partitionBy(*batch).parquet(f"{self.folder}/{name}")
        return name

    def _read(self, run: tuple[str, int | None]) -> DataFrame:
        name, batch = run
        columns = "_h1 bigint, _h2 bigint, _documents bigint"
        rows = self.spark.read.schema(columns if batch is None else f"_batch int, {columns}").parquet(f"{self.folder}/{name}")
        return rows if batch is None else rows.where(F.col("_batch") == batch).drop("_batch")

    def add(self, documents: DataFrame, text: str = "text", batches: int = 1) -> None:
        """Add documents: per batch, a run with the number of its documents that hold each line.

        A large first load can be cut into several batches by hashed id; their
        runs are written in one pass over the texts and then merged by level.
        """
        batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
        lines = documents.select(batch.alias("_batch"), F.explode(
            F.array_distinct(_hashes(F.coalesce(F.col(text), F.lit(""))))).alias("_line")).where("_line is not null")
        counts = lines.groupBy("_batch", *[F.col(f"_line.{h}").alias(h) for h in HASH]).agg(F.count("*").alias("_documents"))
        load = self._write(counts, "_batch")
        for number in range(batches):
            self.levels[0].append((load, number))
            self._compact()
        self.version += 1
        listed = [(self.version, level, place, *run) for level, runs in enumerate(self.levels) for place, run in enumerate(runs)]
        self.spark.createDataFrame(listed, self.LISTED).coalesce(1).write.mode("append").parquet(f"{self.folder}/levels")

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fanout:
                continue
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append((self._write(self._merged(runs)), None))
            self.levels[level] = []

    def _merged(self, runs: list[tuple[str, int | None]]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(self._read, runs)).groupBy(*HASH).agg(F.sum("_documents").alias("_documents"))

    def common(self, least: int) -> DataFrame:
        """Hashes of the lines that at least ``least`` documents of all batches hold."""
        runs = [run for level in self.levels for run in level]
        merged = self._read(runs[0]) if len(runs) == 1 else self._merged(runs)
        return merged.where(F.col("_documents") >= least).select(*HASH)


def drop_common_lines(documents: DataFrame, runs: LineRuns, min_documents: int = 10, text: str = "text",
                      kept: str = "kept") -> DataFrame:
    """Remove every line whose key at least ``min_documents`` documents hold.

    Adds ``n_lines`` (before removal), ``n_dropped`` and ``kept`` (the other
    lines in order, joined by line feeds; "" if none stays) to the given
    columns, replacing any of these names. A null or empty text is one empty
    line; empty lines have no key and always stay, as do all lines of a row
    without a doc_id. Other doc_ids must be unique. Only the numbers of the
    lines to drop travel to the documents, and a line that a third of all
    documents share is met by a join whose skewed side Spark splits.
    """
    # The row travels as one struct, so none of its names can clash with those used here.
    rows = documents.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_row"))
    body = F.coalesce(F.col("_row")[text], F.lit(""))
    lines = documents.select(F.col("doc_id").alias("_id"), F.posexplode(_hashes(F.coalesce(F.col(text), F.lit("")))).alias("_at", "_line")) \
        .where("_line is not null").select("_id", "_at", *[F.col(f"_line.{h}").alias(h) for h in HASH])
    dropped = lines.join(runs.common(min_documents), list(HASH), "left_semi") \
        .groupBy("_id").agg(F.collect_set("_at").alias("_dropped"))
    split = F.split(body, "\n", -1)
    stays = F.filter(split, lambda line, at: ~F.array_contains("_dropped", at))
    added = {"n_lines": F.size(split).cast("bigint"),
             "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("bigint"),
             kept: F.when(F.col("_dropped").isNull(), body).otherwise(F.array_join(stays, "\n"))}
    return rows.join(dropped, "_id", "left").select(
        *[F.col("_row")[c].alias(c) for c in documents.columns if c not in added], *[v.alias(k) for k, v in added.items()])


def dedup_lines(documents: DataFrame, min_documents: int = 10, batches: int = 4, runs: LineRuns | None = None,
                kept: str = "kept") -> DataFrame:
    """Add ``documents`` to the runs and remove the lines that are common by then.

    Pass the same ``runs`` again with the next load of documents to compare it
    with all earlier ones as well.
    """
    runs = runs or LineRuns(documents.sparkSession)
    runs.add(documents, batches=batches)
    return drop_common_lines(documents, runs, min_documents, kept=kept)
