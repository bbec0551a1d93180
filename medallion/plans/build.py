"""Jobs that write: appending landed loads, publishing the layers, the daily
refresh, and upserting landed loads into a stored current state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from medallion.plans import breeds
from medallion.plans.breeds import KEY, LOAD_ID, MERGED_FIELDS, ROW_ID
from medallion.plans.checks import data_check_report, failing_errors
from medallion.plans.ingest import discover_paths, flatten_records, history_columns, ingest, landed_records, pending_files
from medallion.plans.layers import BreedLayers
from medallion.plans.views import current_state_sql
from medallion.session import written
from medallion.sources.catalog import namespace, publish_table, publish_view
from medallion.sources.landing import landing_quarantine
from medallion.sources.store import ATTEMPT, CommittedTables, LoadLog, RawHistory

SCHEMA_NAME = "breed_catalog"


class DataCheckError(RuntimeError):
    """An error-severity data check failed; the build is not trusted."""

    def __init__(self, failures: Sequence[str]):
        super().__init__("error-severity data checks failed: " + ", ".join(failures))
        self.failures = list(failures)


class LoadAlreadyCompleted(ValueError):
    """A load id that the load log already marks completed was requested."""


@dataclass
class AppendResult:
    rows: DataFrame          # the history rows of the appended loads
    rejected: DataFrame      # landed files and records that were not loaded, with reasons
    loads: list[str]         # load ids completed by this run


def append_pending_loads(landing: DataFrame, history: RawHistory, log: LoadLog,
                         load_ids: Sequence[str] | None = None) -> AppendResult:
    """Append every landed load not yet completed to the raw history.

    Files that an earlier run or a stream already took are not read again, so a
    rerun after a stop appends each file exactly once; then every load gets its
    row in the load log. Completed loads are skipped, and asking for one
    explicitly raises :class:`LoadAlreadyCompleted`.
    """
    completed = log.completed_loads()
    landed = {r["load_id"] for r in landing.where("load_id is not null").select("load_id").distinct().collect()}
    refused = sorted(set(load_ids or ()) & completed)
    if refused:
        raise LoadAlreadyCompleted(f"loads already completed: {refused}")
    pending = sorted(landed - completed if load_ids is None else landed & set(load_ids))
    columns = history.columns()
    files = pending_files(landing.where(F.col("load_id").isin(pending)), history, log)
    if pending and not files.isEmpty():
        columns = ingest(files, history, columns)
    log.complete(pending, SCHEMA_NAME, columns)
    rows, rejected = history.appended(), history.rejected()
    if rows is None:
        rows = history.read().limit(0)
    if rejected is None:
        rejected = landing_quarantine(landing.limit(0))
    return AppendResult(rows.drop(ATTEMPT).where(F.col(LOAD_ID).isin(pending)),
                        rejected.drop(ATTEMPT).where(F.col("load_id").isin(pending)), pending)


# -------------------------------------------------------------- layer build
LAYER_TABLES = ["gold_breeds", "gold_breeds_excluded", "gold_breed_temperaments", "gold_breed_groups",
                "gold_breed_attributes", "gold_weight_class_summary"]


class PublishedLayers(BreedLayers):
    """Layers read back from the catalog after a build."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target
        bronze = spark.table(f"{namespace('bronze', target)}.bronze_breeds")
        super().__init__(bronze)
        gold_ns = namespace("gold", target)
        self.__dict__.update({
            "silver": spark.table(f"{namespace('silver', target)}.silver_breeds"),
            "gold": spark.table(f"{gold_ns}.gold_breeds"),
            "excluded": spark.table(f"{gold_ns}.gold_breeds_excluded"),
            "temperaments": spark.table(f"{gold_ns}.gold_breed_temperaments"),
            "groups": spark.table(f"{gold_ns}.gold_breed_groups"),
            "attributes": spark.table(f"{gold_ns}.gold_breed_attributes"),
            "weight_class_summary": spark.table(f"{gold_ns}.gold_weight_class_summary"),
        })


def layer_build(spark: SparkSession, history_sql: str, target: str = "dev", strict: bool = False) -> DataFrame:
    """Publish bronze and silver as views and gold as tables for ``target``,
    then run all data checks.

    Returns one row per relation with its row count and the status of the run:
    ``failed`` if a check of severity error failed, else ``passed``; warnings
    change nothing.

    ``history_sql`` reads the raw history; it is only read. The flagged
    frame is persisted once and feeds both the dimension and the
    quarantine; the bridges, wide table and rollup read the written
    dimension. Everything is published before the checks run, so failing rows can be
    inspected. A ``strict`` build that failed then raises :class:`DataCheckError`.
    """
    ns_bronze, ns_silver, ns_gold = (namespace(layer, target) for layer in ("bronze", "silver", "gold"))
    publish_view(spark, ns_bronze, "bronze_breeds", history_sql)
    bronze = spark.table(f"{ns_bronze}.bronze_breeds")
    publish_view(spark, ns_silver, "silver_breeds", current_state_sql(f"`{ns_bronze}`.`bronze_breeds`", bronze.columns))

    # Silver is persisted so the name ranking does not scan the history again.
    silver = BreedLayers(bronze).silver.drop(*breeds.LONG_TEXTS).persist(StorageLevel.MEMORY_AND_DISK)
    flagged = breeds.flag_quality(silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_table(spark, ns_gold, "gold_breeds", breeds.gold_breeds(flagged))
        publish_table(spark, ns_gold, "gold_breeds_excluded", breeds.gold_breeds_excluded(flagged))
        gold = spark.table(f"{ns_gold}.gold_breeds")
        publish_table(spark, ns_gold, "gold_breed_temperaments", breeds.gold_breed_temperaments(gold))
        publish_table(spark, ns_gold, "gold_breed_groups", breeds.gold_breed_groups(gold))
        publish_table(spark, ns_gold, "gold_breed_attributes", breeds.gold_breed_attributes(gold))
        publish_table(spark, ns_gold, "gold_weight_class_summary", breeds.gold_weight_class_summary(gold))

        published = PublishedLayers(spark, target)
        # The silver view holds exactly the persisted rows; checks read those, which need no long texts.
        published.__dict__["silver"] = flagged.drop("exclusion_reasons")
        relations = [(ns_bronze, "bronze_breeds", "view"), (ns_silver, "silver_breeds", "view")] + \
            [(ns_gold, name, "table") for name in LAYER_TABLES]
        sizes = {"silver_breeds": published.silver.count()}
        counts = [(ns, rel, kind, sizes.get(rel) if rel in sizes else spark.table(f"{ns}.{rel}").count())
                  for ns, rel, kind in relations]
        failures = failing_errors(data_check_report(published))
    finally:
        flagged.unpersist()
        silver.unpersist()
    if failures and strict:
        raise DataCheckError(failures)
    status = "failed" if failures else "passed"
    return spark.createDataFrame([(*c, status) for c in counts],
                                 "namespace string, relation string, kind string, row_count bigint, run_status string")


def daily_refresh(spark: SparkSession, landing: DataFrame, history: RawHistory, log: LoadLog,
                  strict: bool = False) -> DataFrame:
    """Append pending landed loads, then rebuild and check the prod layers
    over the extended history. If the append fails nothing is rebuilt."""
    append_pending_loads(landing, history, log)
    return layer_build(spark, history.sql(), target="prod", strict=strict)


# -------------------------------------------------- incremental current state
def state_exprs(fields: Sequence[str]) -> list:
    """Per field, the newest non-null value with its (load, row) order, as a
    struct; ``max`` over such structs is the merge, and it is idempotent."""
    out = []
    for f in fields:
        out.append(F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(LOAD_ID).alias("l"), F.col(ROW_ID).alias("r"),
                                                                F.col(f).alias("v")))).alias(f))
    out.append(F.max(F.struct(F.col(LOAD_ID).alias("l"), F.col(ROW_ID).alias("r"))).alias("_newest"))
    return out


def state_from_rows(rows: DataFrame) -> DataFrame:
    rows = breeds.optional_columns(rows, {f: "string" for f in MERGED_FIELDS})
    return rows.groupBy(KEY).agg(*state_exprs(MERGED_FIELDS))


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Field by field, keep the newer of the stored and the incoming value.

    One row per id on each side; a null id is one group, so ids are
    compared null-safely.
    """
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{KEY}").eqNullSafe(F.col(f"n.{KEY}")), "full_outer")
    cols = [F.coalesce(F.col(f"o.{KEY}"), F.col(f"n.{KEY}")).alias(KEY)]
    for f in MERGED_FIELDS + ["_newest"]:
        cols.append(F.greatest(F.col(f"o.{f}"), F.col(f"n.{f}")).alias(f))
    return joined.select(*cols)


def state_to_current(state: DataFrame) -> DataFrame:
    """Silver columns from a stored state."""
    merged = state.select(KEY, *[F.col(f)["v"].alias(f) for f in MERGED_FIELDS],
                          F.col("_newest")["l"].alias(LOAD_ID), F.col("_newest")["r"].alias(ROW_ID))
    return breeds.parse_current(merged)


class CurrentStateStore:
    """The stored current state: one row per id holding each field's newest
    value and its order, and the list of what the state covers.

    Ids are dealt to buckets by hash. A merge writes new versions of the buckets
    that it touches and commits them; readers take the newest version of each
    bucket. One job at a time may merge."""

    BUCKET = "_bucket"

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = 100_000):
        self.spark, self.tables, self.bucket_rows = spark, CommittedTables(spark, root), bucket_rows

    def _versions(self) -> DataFrame | None:
        """(_bucket, _attempt): where the newest version of each bucket lies."""
        written = self.tables.read("buckets")
        if written is None:
            return None
        newest = F.max_by(ATTEMPT, F.struct("committed_at", ATTEMPT)).alias(ATTEMPT)
        return written.join(self.tables.commits(), ATTEMPT).groupBy(self.BUCKET).agg(newest)

    def read_state(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The newest state of all or of the given buckets; None before the first write."""
        versions = self._versions()
        if versions is None:
            return None
        state = self.tables.read("state")
        if state is None:  # an empty history leaves no files
            return state_from_rows(self.spark.createDataFrame([], ", ".join(f"`{c}` string" for c in breeds.RAW_COLUMNS)))
        if buckets is not None:
            state = state.where(F.col(self.BUCKET).isin(list(buckets)))
        return state.join(versions, [self.BUCKET, ATTEMPT], "left_semi").drop(self.BUCKET, ATTEMPT)

    def covered(self) -> DataFrame:
        """(source): appends of the history and landed paths that the state holds."""
        return self.tables.read("covered").select("source")

    def _dealt(self, state: DataFrame, buckets: int) -> DataFrame:
        return state.withColumn(self.BUCKET, F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int"))

    def _write(self, state: DataFrame, touched: DataFrame, sources: DataFrame) -> None:
        self.tables.write({"state": state.repartition(self.BUCKET), "buckets": touched, "covered": sources}, partition_by={"state": self.BUCKET})

    def initialize(self, history: RawHistory) -> None:
        """Build the state once from the full history, in buckets of about ``bucket_rows`` ids."""
        appends = self.spark.createDataFrame([(a,) for a in history.tables.attempts()], "source string")
        rows = history.read()
        buckets = 16 + rows.agg(F.approx_count_distinct(KEY)).first()[0] // self.bucket_rows
        everywhere = self.spark.range(buckets).select(F.col("id").cast("int").alias(self.BUCKET))
        self._write(self._dealt(state_from_rows(rows), buckets), everywhere, appends)

    def merge(self, new: DataFrame, sources: DataFrame) -> None:
        """Merge states into the buckets of their ids; all other buckets stay as they are."""
        buckets = self._versions().count()
        incoming = written(self._dealt(new, buckets), "incoming-states")
        touched = incoming.select(self.BUCKET).distinct()
        numbers = [r[0] for r in touched.collect()]  # one number per bucket at most
        merged = merge_states(self.read_state(numbers), incoming.drop(self.BUCKET))
        self._write(self._dealt(merged, buckets), touched, sources)

    def current(self) -> DataFrame:
        state = self.read_state()
        if state is None:
            raise ValueError("the current-state store is empty; initialize it first")
        return state_to_current(state)


def merge_landed_into_current(landing: DataFrame, store: CurrentStateStore, history: RawHistory, log: LoadLog) -> DataFrame:
    """Bring the stored current state up to date and return it.

    Merged are the appends to the history that the state does not cover yet, and
    the landed files that the history has still to take, flattened exactly as
    the append job would write them. So the result equals the current state over
    the extended history, whether the append runs before, after or not at all.
    Only new rows and the buckets of the stored state that hold their ids are read
    and written. Merging keeps the newest value per field, so a row that comes again changes nothing.
    """
    covered = store.covered()
    files = pending_files(landing, history, log).join(covered.select(F.col("source").alias("path")), "path", "left_anti")
    records = landed_records(files)
    new = state_from_rows(flatten_records(records, history_columns(history.columns(), discover_paths(records))))
    sources = files.select(F.col("path").alias("source")).distinct()
    commits, appended = history.tables.commits(), history.appended()
    if appended is not None:
        fresh = commits.select(F.col(ATTEMPT).alias("source")).join(covered, "source", "left_anti")
        rows = appended.join(fresh.select(F.col("source").alias(ATTEMPT)), ATTEMPT, "left_semi")
        new, sources = merge_states(state_from_rows(rows), new), sources.unionByName(fresh)
    if not sources.isEmpty():
        store.merge(new, sources)
    return store.current()
