"""Following breeds and their values from landing to the dashboard: what got lost,
what survives only through older loads, and what the next refresh would change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from medallion.operators.fingerprint import row_fingerprint
from medallion.operators.projection import optional_columns
from medallion.plans.breeds import KEY, LOAD_ID, MERGED_FIELDS, OPTIONAL_RAW_COLUMNS, RAW_VALUE_COLUMNS
from medallion.plans.build import DataCheckError, merge_states, state_exprs, state_from_rows, state_to_current
from medallion.plans.ingest import discover_paths, flatten_records, history_columns, landed_records, pending_files
from medallion.plans.layers import BreedLayers, MaterializedLayers
from medallion.session import scratch_folder, written
from medallion.sources.store import LoadLog, RawHistory


def landed_rows(files: DataFrame) -> DataFrame:
    """Landed records as history rows, with the path and position that each came from."""
    records = landed_records(files)
    columns = history_columns(RAW_VALUE_COLUMNS, discover_paths(records))
    return flatten_records(records, {c: columns[c] for c in RAW_VALUE_COLUMNS}, keep=["path", "record_index"])


def landed_but_not_in_history(landing: DataFrame, runs: DataFrame, history: DataFrame) -> DataFrame:
    """Landed records of completed loads that the history lacks or holds with other values.

    A record is fine if a history row of its load equals it in every value column.
    For the others, each value is looked up by itself among the rows of the same
    load and id, so a load with many rows of one id (or without ids) costs no
    more than its number of rows. ``differing_columns`` can be empty: every value
    is there then, but no single row has them all.
    """
    history = optional_columns(history, OPTIONAL_RAW_COLUMNS)
    completed = runs.where("status = 0").select("load_id").distinct()
    landed = written(landed_rows(landing.join(completed, "load_id", "left_semi")), "landed-rows")
    held = history.join(landed.select(LOAD_ID).distinct(), LOAD_ID, "left_semi")
    one, two = row_fingerprint(RAW_VALUE_COLUMNS)
    unmatched = written(landed.withColumns({"_one": one, "_two": two}).join(
        held.select(LOAD_ID, one.alias("_one"), two.alias("_two")), [LOAD_ID, "_one", "_two"], "left_anti"), "unmatched-rows")

    def cells(rows: DataFrame, *keep: str) -> DataFrame:
        """A row per value, told apart by load, column and a fingerprint of id and value."""
        values = rows.select(LOAD_ID, KEY, *keep, F.posexplode(F.array(*RAW_VALUE_COLUMNS)).alias("_column", "_value"))
        one, two = row_fingerprint([KEY, "_value"])
        return values.select(LOAD_ID, KEY, *keep, "_column", one.alias("_one"), two.alias("_two"))

    place = [LOAD_ID, "_column", "_one", "_two"]
    known = cells(held.join(unmatched.select(LOAD_ID).distinct(), LOAD_ID, "left_semi")).select(*place).distinct()
    lost = F.sort_array(F.collect_list(F.when(F.col("_known").isNull(), F.col("_column"))))
    found = cells(unmatched, "path", "record_index").join(known.withColumn("_known", F.lit(True)), place, "left") \
        .groupBy(F.col(LOAD_ID).alias("load_id"), "path", "record_index", KEY).agg(lost.alias("_lost"))
    # The id is the first column; no row of the load has it if even that value is unknown.
    missing = F.array_contains("_lost", 0)
    names = F.array(*[F.lit(c) for c in RAW_VALUE_COLUMNS])
    return found.select("load_id", "path", F.col("record_index").cast("bigint").alias("record_index"), KEY,
                        F.when(missing, "missing").otherwise("different").alias("problem"),
                        F.when(~missing, F.transform("_lost", lambda at: F.get(names, at))).alias("differing_columns"))


def carried_forward_values(history: DataFrame) -> DataFrame:
    """Current values that the breed's newest row no longer has.

    A null never clears a value, so these come from older rows. ``later_loads``
    counts the loads with a row of the breed since then. One aggregation; what it
    gathers per breed is the list of its loads.
    """
    history = optional_columns(history, {f: "string" for f in MERGED_FIELDS})
    states = history.groupBy(KEY).agg(*state_exprs(MERGED_FIELDS), F.collect_set(LOAD_ID).alias("_loads"))

    def carried(field: str):
        value = F.col(field)
        later = F.size(F.filter("_loads", lambda load: load > value["l"])).cast("bigint")
        older = F.struct(value["l"], value["r"]) < F.struct(F.col("_newest")["l"], F.col("_newest")["r"])
        return F.when(value.isNotNull() & older, F.struct(
            F.lit(field).alias("field"), value["v"].alias("value"), value["l"].alias("value_load_id"),
            value["r"].alias("value_row_id"), later.alias("later_loads")))

    return states.where(F.col("name").isNotNull()) \
        .select(KEY, F.explode(F.array_compact(F.array(*map(carried, MERGED_FIELDS)))).alias("_carried")).select(KEY, "_carried.*")


def breed_accounting(landing: DataFrame, layers: BreedLayers) -> DataFrame:
    """Where every id ever fetched ended up: landed, unnamed, quarantined, accepted or dashboard.

    All places that know an id are put under each other and met in one
    aggregation, in which null ids are one id. Raises :class:`DataCheckError` if a
    current breed is not in exactly one of the dimension and the quarantine.
    """
    def known(rows: DataFrame, place: str, key: str = KEY, name: str | None = None, reasons: str | None = None) -> DataFrame:
        return rows.select(F.col(key).alias(KEY), F.lit(place).alias("_place"),
                           (F.col(name) if name else F.lit(None).cast("string")).alias("breed_name"),
                           (F.col(reasons) if reasons else F.lit(None).cast("array<string>")).alias("exclusion_reasons"))

    places = reduce(DataFrame.unionByName, [
        known(landed_rows(landing), "landing"), known(layers.history, "history"), known(layers.silver, "silver", name="breed_name"),
        known(layers.excluded, "excluded", reasons="exclusion_reasons"),
        known(layers.gold, "gold", key="breed_id"), known(layers.attributes, "attributes", key="breed_id")])
    count = {p: F.count_if(F.col("_place") == p).alias(f"_{p}") for p in ("history", "silver", "excluded", "gold", "attributes")}
    found = written(places.groupBy(KEY).agg(F.max("breed_name").alias("breed_name"), F.max("exclusion_reasons").alias("exclusion_reasons"),
                                            *count.values()), "breed-places")
    if not found.where("_silver > 1 or _silver != _excluded + _gold").isEmpty():
        raise DataCheckError(["breed_accounting"])
    outcome = F.when(F.col("_history") == 0, "landed").when(F.col("_silver") == 0, "unnamed") \
        .when(F.col("_excluded") > 0, "quarantined").when(F.col("_attributes") > 0, "dashboard").otherwise("accepted")
    return found.select(KEY, outcome.alias("outcome"), "breed_name", "exclusion_reasons")


# The gold relations with the layer that holds each, and their keys.
GOLD_KEYS = {
    "gold_breeds": ("gold", ["breed_id"]),
    "gold_breeds_excluded": ("excluded", ["id"]),
    "gold_breed_temperaments": ("temperaments", ["breed_id", "trait"]),
    "gold_breed_groups": ("groups", ["breed_id", "breed_group"]),
    "gold_breed_attributes": ("attributes", ["breed_id", "breed_group", "trait"]),
    "gold_weight_class_summary": ("weight_class_summary", ["weight_class"]),
}


def row_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row that counts the rows of two versions of a table, and those added, removed and changed.

    Rows are matched by ``key``, null equal to null. Only keys and fingerprints are shuffled.
    """
    values = F.struct(*row_fingerprint([c for c in before.columns if c not in key]))
    empty = F.lit(None).cast("struct<col1:bigint,col2:bigint>")
    both = before.select(*key, values.alias("_before"), empty.alias("_after")).union(after.select(*key, empty, values))
    matched = both.groupBy(*key).agg(F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    old, new = F.col("_before").isNotNull(), F.col("_after").isNotNull()
    return matched.agg(F.count_if(old).alias("rows_before"), F.count_if(new).alias("rows_after"), F.count_if(~old).alias("rows_added"),
                       F.count_if(~new).alias("rows_removed"), F.count_if(old & new & (F.col("_before") != F.col("_after"))).alias("rows_changed"))


def refresh_preview(landing: DataFrame, history: RawHistory, log: LoadLog) -> DataFrame:
    """What the next daily refresh would do to each gold table, without doing it.

    The history is collapsed once; the pending records are merged into that state
    instead of into the history. Nothing is appended or published.
    """
    spark = landing.sparkSession
    records = landed_records(pending_files(landing.where("load_id is not null"), history, log))
    pending = flatten_records(records, history_columns(history.columns(), discover_paths(records)))
    states = written(state_from_rows(history.read()), "current-states")

    def layers(state: DataFrame) -> BreedLayers:
        current = MaterializedLayers(history.read(), state_to_current(state))
        return MaterializedLayers.write(current, scratch_folder(spark, "preview"))

    before, after = layers(states), layers(merge_states(states, state_from_rows(pending)))
    return reduce(DataFrame.unionByName, [
        row_changes(getattr(before, layer), getattr(after, layer), key).select(F.lit(relation).alias("relation"), "*")
        for relation, (layer, key) in GOLD_KEYS.items()])
