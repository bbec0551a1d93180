"""Audits of the raw history: load health, changes over time, versions.

All of them read the append-only history (and, where they need load
status, the load log, which has one row per load attempt).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from medallion.operators.fingerprint import row_fingerprint
from medallion.operators.history import value_as_of_each_load
from medallion.operators.projection import optional_columns
from medallion.operators.ranking import count_later_but_lower
from medallion.plans import breeds
from medallion.plans.breeds import KEY, LOAD_ID, MERGED_FIELDS, RAW_VALUE_COLUMNS, ROW_ID
from medallion.plans.layers import BreedLayers
from medallion.plans.reports import count_reasons
from medallion.session import scratch_folder


def completed_loads(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct load ids of the history whose load log has a status-0 row."""
    done = runs.where(F.col("status") == 0).select(F.col("load_id").alias(LOAD_ID)).distinct()
    return history.select(LOAD_ID).distinct().join(done, LOAD_ID, "left_semi")


def completed_load_ids(history: DataFrame, runs: DataFrame) -> list[str]:
    """Completed load ids present in the history, in load order.

    One id per load (a day's snapshot), so the list is small; as literals
    they let filters on _load_id prune Parquet row groups.
    """
    return sorted(r[LOAD_ID] for r in completed_loads(history, runs).collect())


def latest_completed_load(history: DataFrame, runs: DataFrame) -> Column:
    """The greatest completed load id present in the history (null if none)."""
    ids = completed_load_ids(history, runs)
    return F.lit(ids[-1] if ids else None).cast("string")


def previous_completed_load(history: DataFrame, runs: DataFrame) -> Column:
    """The second greatest completed load id in the history (null if none)."""
    ids = completed_load_ids(history, runs)
    return F.lit(ids[-2] if len(ids) >= 2 else None).cast("string")


# ------------------------------------------------------------ snapshot diff
def snapshot_diff(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per completed load (after the first): ids added, removed, changed, unchanged.

    An id's content in a load is the set of its distinct value tuples. Each
    tuple is reduced to a 128-bit fingerprint and the set to (size, sum of
    fingerprints), so only fixed-width rows are shuffled.
    """
    content = [c for c in RAW_VALUE_COLUMNS if c != KEY and c in history.columns]
    ids = completed_load_ids(history, runs)
    links = [(ids[i], ids[i - 1] if i else None, ids[i + 1] if i + 1 < len(ids) else None)
             for i in range(len(ids))]
    chain = history.sparkSession.createDataFrame(
        links, f"{LOAD_ID} string, previous_load_id string, _next_load_id string")
    h1, h2 = row_fingerprint(content)
    rows = history.where(F.col(KEY).isNotNull() & F.col(LOAD_ID).isin(ids)) \
        .select(LOAD_ID, KEY, h1.alias("_h1"), h2.alias("_h2")).distinct()
    sig = rows.groupBy(LOAD_ID, KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2"))
    # One row per (id, load): its neighbours tell what the load added and what the next one lost.
    w = Window.partitionBy(KEY).orderBy(LOAD_ID)
    signature = F.struct("_n", "_s1", "_s2")
    seen = sig.select(LOAD_ID, KEY, signature.alias("_now"), F.lag(LOAD_ID).over(w).alias("_last_load"),
                      F.lag(signature).over(w).alias("_before"), F.lead(LOAD_ID).over(w).alias("_later_load")).join(chain, LOAD_ID)
    kept = F.col("_last_load").eqNullSafe(F.col("previous_load_id"))
    events = F.array(
        F.struct(F.col(LOAD_ID).alias("_load"), F.when(~kept, "ids_added").when(F.col("_now") == F.col("_before"), "ids_unchanged")
                 .otherwise("ids_changed").alias("_event")),
        F.struct(F.col("_next_load_id").alias("_load"),
                 F.when(~F.col("_later_load").eqNullSafe(F.col("_next_load_id")), "ids_removed").alias("_event")))
    counts = seen.select(F.explode(events).alias("e")).groupBy("e._load").agg(
        *[F.count_if(F.col("e._event") == name).alias(name) for name in ("ids_added", "ids_removed", "ids_changed", "ids_unchanged")])
    out = chain.where(F.col("previous_load_id").isNotNull()).join(
        counts, chain[LOAD_ID] == counts["_load"], "left")
    return out.select(F.col(LOAD_ID).alias("load_id"), "previous_load_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("ids_added", "ids_removed", "ids_changed", "ids_unchanged")])


# -------------------------------------------------------- change log, SCD2
def _merged_as_of_loads(history: DataFrame) -> DataFrame:
    h = optional_columns(history, {f: "string" for f in MERGED_FIELDS}).where(F.col(KEY).isNotNull())
    return value_as_of_each_load(h, KEY, LOAD_ID, ROW_ID, MERGED_FIELDS)


def breed_change_log(history: DataFrame) -> DataFrame:
    """Every change of an id's merged value per field, by load.

    The running merge sorts one row per (id, load), so an id's window is
    bounded by the number of loads, not by its raw rows.
    """
    asof = _merged_as_of_loads(history)
    w = Window.partitionBy(KEY).orderBy(LOAD_ID)
    lagged = asof.select(KEY, LOAD_ID, *MERGED_FIELDS,
                         *[F.lag(F.col(f)).over(w).alias(f"_old_{i}") for i, f in enumerate(MERGED_FIELDS)])
    fields = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_old_{i}").alias("old_value"), F.col(f).alias("new_value"))
        for i, f in enumerate(MERGED_FIELDS)]))
    stacked = lagged.select(KEY, F.col(LOAD_ID).alias("load_id"), fields.alias("c")) \
        .select(KEY, "c.field", "load_id", "c.old_value", "c.new_value")
    return stacked.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def breed_versions_scd2(history: DataFrame) -> DataFrame:
    """Type-2 versions of each id's merged record with validity by load."""
    asof = _merged_as_of_loads(history)
    w = Window.partitionBy(KEY).orderBy(LOAD_ID)
    changed = F.lit(False)
    for f in MERGED_FIELDS:
        changed = changed | ~F.lag(F.col(f)).over(w).eqNullSafe(F.col(f))
    starts = asof.select("*", (F.row_number().over(w) == 1).alias("_first"), changed.alias("_changed")) \
        .where(F.col("_first") | F.col("_changed"))
    v = Window.partitionBy(KEY).orderBy(LOAD_ID)
    return starts.select(
        KEY,
        F.row_number().over(v).cast("bigint").alias("version"),
        F.col(LOAD_ID).alias("valid_from_load"),
        F.lead(LOAD_ID).over(v).alias("valid_to_load"),
        F.lead(LOAD_ID).over(v).isNull().alias("is_current"),
        *MERGED_FIELDS)


def current_state_as_of(history: DataFrame, load_id: Column | str) -> DataFrame:
    """Silver as it stood after ``load_id``: only rows with _load_id <= it count."""
    bound = F.lit(load_id) if isinstance(load_id, str) else load_id
    return breeds.silver_breeds(history.where(F.col(LOAD_ID) <= bound))


# ------------------------------------------------------------- load health
def load_summary(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per load: rows, distinct ids, null ids, repeats, conflicts, missing
    names, new ids, and the load log's status.

    Rows sharing a _row_id are copies, so distinct rows are counted by row
    id. Counting goes (load, id, row id) -> (load, id) -> load, each step
    on already reduced rows.
    """
    per_row = history.groupBy(LOAD_ID, KEY, ROW_ID).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.count_if(F.col("name").isNull()).alias("_null_names"))
    per_id = per_row.groupBy(LOAD_ID, KEY).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum("_null_names").alias("_null_names"))
    first_seen = per_id.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(LOAD_ID).alias(LOAD_ID)) \
        .groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("new_ids"))
    per_load = per_id.groupBy(LOAD_ID).agg(
        F.sum("_rows").alias("rows"),
        F.count_if(F.col(KEY).isNotNull()).alias("distinct_ids"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("_rows")).otherwise(0)).alias("null_id_rows"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("repeated_rows"),
        F.count_if(F.col(KEY).isNotNull() & (F.col("_distinct_rows") > 1)).alias("conflict_ids"),
        F.sum("_null_names").alias("null_name_rows"))
    # A load can have several log rows; its first completed one counts, else its first.
    log = runs.groupBy(F.col("load_id").alias(LOAD_ID)).agg(F.min(F.struct(
        (F.col("status") != 0).alias("failed"), "inserted_at", F.col("status").cast("bigint").alias("status"))).alias("_log")) \
        .select(LOAD_ID, "_log.status", "_log.inserted_at")
    out = per_load.join(first_seen, LOAD_ID, "left").join(log, LOAD_ID, "left")
    return out.select(F.col(LOAD_ID).alias("load_id"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                        ("rows", "distinct_ids", "null_id_rows", "repeated_rows", "conflict_ids",
                         "null_name_rows", "new_ids")],
                      "status", "inserted_at")


def repeated_raw_rows(history: DataFrame) -> DataFrame:
    """Raw rows stored more than once, with their number of copies."""
    return history.groupBy(ROW_ID).agg(
        F.min(LOAD_ID).alias(LOAD_ID), F.min(KEY).alias(KEY),
        F.count(F.lit(1)).cast("bigint").alias("copies")).where(F.col("copies") > 1)


def same_load_conflicts(history: DataFrame) -> DataFrame:
    """Ids with more than one distinct raw row inside one load."""
    grouped = history.where(F.col(KEY).isNotNull()).groupBy(KEY, LOAD_ID).agg(
        F.array_sort(F.collect_set(ROW_ID)).alias("row_ids"))
    return grouped.where(F.size("row_ids") > 1).select(
        KEY, F.col(LOAD_ID).alias("load_id"), F.size("row_ids").cast("bigint").alias("n_rows"), "row_ids")


def null_rate_by_load(history: DataFrame, columns: Sequence[str] = RAW_VALUE_COLUMNS) -> DataFrame:
    """Per load and raw column: rows, null rows and their share, in one pass."""
    cols = [c for c in columns if c in history.columns]
    agg = history.groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("rows"),
                                       *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = agg.select(LOAD_ID, "rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("s"))
    return stacked.select(F.col(LOAD_ID).alias("load_id"), "s.column_name",
                          F.col("rows").cast("bigint"), F.col("s.null_rows").cast("bigint").alias("null_rows"),
                          (F.col("s.null_rows") / F.col("rows")).alias("null_share"))


def column_first_seen(history: DataFrame) -> DataFrame:
    """First and last load in which each raw column carried a value."""
    cols = [c for c in RAW_VALUE_COLUMNS if c in history.columns]
    aggs = []
    for c in cols:
        load = F.when(F.col(c).isNotNull(), F.col(LOAD_ID))
        aggs += [F.min(load).alias(f"{c}__first"), F.max(load).alias(f"{c}__last"), F.count(c).alias(f"{c}__n")]
    agg = history.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__first").alias("first_load_id"),
                 F.col(f"{c}__last").alias("last_load_id"), F.col(f"{c}__n").cast("bigint").alias("non_null_rows"))
        for c in cols]))
    return agg.select(stacked.alias("s")).select("s.*")


def late_committed_loads(runs: DataFrame) -> DataFrame:
    """Load attempts committed after a load with a greater id, and how many such loads there are."""
    log = runs.select("load_id", F.col("status").cast("bigint").alias("status"), "inserted_at")
    return count_later_but_lower(log, "load_id", "inserted_at", "newer_committed_before").where("newer_committed_before > 0")


def failed_load_rows(history: DataFrame, runs: DataFrame) -> DataFrame:
    """History rows of load attempts that never completed."""
    done = runs.where(F.col("status") == 0).select(F.col("load_id").alias(LOAD_ID)).distinct()
    return history.join(done, LOAD_ID, "left_anti").select(*history.columns)


def stale_breeds(layers: BreedLayers, runs: DataFrame) -> DataFrame:
    """Current breeds missing from the latest completed snapshot.

    silver's load_id is the newest load among the id's rows, which is when
    the breed was last seen.
    """
    history = layers.bronze
    latest = latest_completed_load(history, runs)
    present = history.where(F.col(LOAD_ID) == latest).select(KEY)
    return layers.silver.join(present, KEY, "left_anti").select(
        KEY, "breed_name", F.col("load_id").alias("last_seen_load_id"))


def flagged_as_of_loads(history: DataFrame, loads: Sequence[str]) -> DataFrame:
    """The current state with its exclusion reasons as of each of ``loads``, named by ``load_id``.

    The history is scanned once. An id's merged values hold from one load that
    has it to the next, so each version is repeated for the given loads in
    between; with full snapshots that is about one row per raw row. Only the
    columns that the rules read are kept.
    """
    history = optional_columns(history, {f: "string" for f in MERGED_FIELDS}).where(F.col(LOAD_ID).isNotNull())
    versions = value_as_of_each_load(history, KEY, LOAD_ID, ROW_ID, MERGED_FIELDS)
    until = F.lead(LOAD_ID).over(Window.partitionBy(KEY).orderBy(LOAD_ID))
    wanted = F.array(*[F.lit(load) for load in loads]).cast("array<string>")
    held = F.filter(wanted, lambda load: (load >= F.col(LOAD_ID)) & (F.col("_until").isNull() | (load < F.col("_until"))))
    states = versions.withColumn("_until", until).select(
        KEY, *MERGED_FIELDS, F.explode(held).alias(LOAD_ID), F.lit(None).cast("string").alias(ROW_ID))
    folder = scratch_folder(history.sparkSession, "states")
    breeds.parse_current(states).select("load_id", "id", "breed_name", "temperament_list", *breeds.MEASURE_COLUMNS) \
        .write.mode("errorifexists").parquet(folder)
    return breeds.flag_quality(history.sparkSession.read.parquet(folder), within=["load_id"])


def quarantine_reason_trend(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Quarantined breeds per exclusion reason as of each completed load."""
    return count_reasons(flagged_as_of_loads(history, completed_load_ids(history, runs)), "load_id")


def quarantine_history(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per completed load and exclusion reason: breeds that have it, that got it and that lost it.

    "Got" and "lost" compare with the previous completed load. Each breed's reason
    is noted for its own load and for the next one, so one aggregation tells what
    was there before; null ids are one breed.
    """
    loads = completed_load_ids(history, runs)
    in_order = F.array(*map(F.lit, loads)).cast("array<string>")
    held = flagged_as_of_loads(history, loads).select("id", "load_id", F.explode("exclusion_reasons").alias("reason"))
    noted = held.select("id", "reason", F.explode(F.array(
        F.struct("load_id", F.lit(True).alias("now")),
        F.struct(F.get(in_order, F.array_position(in_order, F.col("load_id"))).alias("load_id"), F.lit(False).alias("now")))).alias("_at"))
    now, before = F.col("_now"), F.col("_before")
    return noted.select("id", "reason", "_at.*").where("load_id is not null").groupBy("load_id", "reason", "id") \
        .agg(F.bool_or("now").alias("_now"), F.bool_or(~F.col("now")).alias("_before")).groupBy("load_id", "reason") \
        .agg(F.count_if(now).alias("num_breeds"), F.count_if(now & ~before).alias("new_breeds"), F.count_if(before & ~now).alias("released_breeds"))


def _accepted_before_and_after(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Breeds accepted as of one of the two latest completed loads, with their
    name and weight class then: (breed_id, before, after), null where not accepted."""
    loads = completed_load_ids(history, runs)[-2:]
    latest, previous = (loads[::-1] + [None, None])[:2]
    accepted = flagged_as_of_loads(history, loads).where("size(exclusion_reasons) = 0 and id is not null")
    state = F.struct(F.col("breed_name").alias("name"), breeds.weight_class("weight_metric_max_kg").alias("weight_class"))
    return accepted.groupBy(F.col("id").alias("breed_id")).agg(
        F.max(F.when(F.col("load_id") == F.lit(previous), state)).alias("before"),
        F.max(F.when(F.col("load_id") == F.lit(latest), state)).alias("after"))


def gold_dimension_changes(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Breeds that entered or left gold between the two latest completed loads."""
    return _accepted_before_and_after(history, runs).where("before is null or after is null").select(
        "breed_id", F.coalesce("after.name", "before.name").alias("breed_name"),
        F.when(F.col("after").isNotNull(), "entered").otherwise("left").alias("change_type"))


def weight_class_transitions(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Accepted breeds whose weight class changed between the two latest
    completed loads, with the class before and after."""
    return _accepted_before_and_after(history, runs).where("before.weight_class != after.weight_class").select(
        "breed_id", F.col("after.name").alias("breed_name"), F.col("before.weight_class").alias("previous_class"),
        F.col("after.weight_class").alias("latest_class"))


def schema_drift_report(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per load and raw column, where a column starts or stops carrying values
    compared with the previous load, with the load log's schema hashes.

    Built on the per-load null counts (one aggregation); the comparison
    orders one row per (column, load).
    """
    rates = null_rate_by_load(history, [c for c in history.columns if c not in (LOAD_ID, ROW_ID)])
    w = Window.partitionBy("column_name").orderBy("load_id")
    carried = rates.select("load_id", "column_name", (F.col("null_rows") < F.col("rows")).alias("_has"))
    flagged = carried.select("*", F.lag("_has").over(w).alias("_had"), F.lag("load_id").over(w).alias("previous_load_id"))
    changes = flagged.where(F.col("_had").isNotNull() & (F.col("_has") != F.col("_had"))).select(
        "load_id", "previous_load_id", "column_name",
        F.when(F.col("_has"), F.lit("appeared")).otherwise(F.lit("disappeared")).alias("change"))
    log = runs.groupBy("load_id").agg(F.max_by("schema_version_hash", "inserted_at").alias("schema_version_hash"))
    prev_log = log.select(F.col("load_id").alias("previous_load_id"),
                          F.col("schema_version_hash").alias("previous_schema_version_hash"))
    return changes.join(log, "load_id", "left").join(prev_log, "previous_load_id", "left").select(
        "load_id", "previous_load_id", "column_name", "change", "schema_version_hash",
        "previous_schema_version_hash")
