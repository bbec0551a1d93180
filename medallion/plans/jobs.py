"""Entry points: each job takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from medallion.plans import audit as _audit
from medallion.plans import build as _build
from medallion.plans import checks as _checks
from medallion.plans import graphs as _graphs
from medallion.plans import masters as _masters
from medallion.plans import models as _models
from medallion.plans import reconcile as _reconcile
from medallion.plans import recovery as _recovery
from medallion.plans import reports as _reports
from medallion.plans.breeds import RAW_COLUMNS, RAW_VALUE_COLUMNS
from medallion.plans.layers import BreedLayers, MaterializedLayers
from medallion.session import scratch_folder, written
from medallion.sources import compact as _compact
from medallion.sources import exports as _exports
from medallion.sources import landing as _landing
from medallion.sources.catalog import namespace, publish_table
from medallion.sources.store import LoadLog, RawHistory, parquet_sql
from medallion.sources.tables import history_scan, read_table, table_path


def breed_layers(spark: SparkSession, data_dir: str) -> BreedLayers:
    """Layers planned lazily over the raw history."""
    return BreedLayers(history_scan(spark, table_path(data_dir, "breed_history")))


def shared_layers(spark: SparkSession, data_dir: str) -> BreedLayers:
    """Layers for jobs that read silver or gold several times.

    Column pruning makes each such read a separate scan and shuffle of the
    raw history, so the flagged current state (one row per breed) is written
    once under the session's checkpoint root and every read starts there.
    """
    return MaterializedLayers.write(breed_layers(spark, data_dir), scratch_folder(spark, "flagged"))


def gold_layers(spark: SparkSession, data_dir: str) -> BreedLayers:
    """Layers for jobs that read gold once: the history is scanned once, for the written current state."""
    return MaterializedLayers.write(breed_layers(spark, data_dir), scratch_folder(spark, "silver"), flags=False)


def _stored(spark: SparkSession, name: str, df: DataFrame, layer: str = "gold") -> DataFrame:
    """Write a relation to the development catalog and read it from there."""
    return spark.table(publish_table(spark, namespace(layer), name, df))


# ----------------------------------------------------------------- layers
def bronze_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw history unchanged: every row of every load, repeats kept."""
    return breed_layers(spark, data_dir).bronze


def silver_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state: one row per named breed id, parsed and flagged."""
    return breed_layers(spark, data_dir).silver


def gold_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted breed dimension."""
    return _stored(spark, "gold_breeds", gold_layers(spark, data_dir).gold)


def gold_breeds_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined current breeds with every reason, in rule order."""
    return gold_layers(spark, data_dir).excluded


def gold_breed_temperaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge of accepted breeds to their traits."""
    return _stored(spark, "gold_breed_temperaments", gold_layers(spark, data_dir).temperaments)


def gold_breed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge of accepted breeds to their canonical groups."""
    return _stored(spark, "gold_breed_groups", gold_layers(spark, data_dir).groups)


def gold_breed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table: breed x group x trait with size class and measures."""
    return _stored(spark, "gold_breed_attributes", gold_layers(spark, data_dir).attributes)


def gold_weight_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and averages per weight class."""
    return _stored(spark, "gold_weight_class_summary", gold_layers(spark, data_dir).weight_class_summary)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct totals for every combination of group, trait and weight class."""
    return _stored(spark, "dashboard_totals", _reports.dashboard_totals(gold_layers(spark, data_dir)))


def breed_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per breed that several ids describe.

    The crosswalk from every id to its master is stored as the silver table
    ``breed_crosswalk``.
    """
    states = written(_masters.breed_states(_history(spark, data_dir)), "breed-states")
    crosswalk = _stored(spark, "breed_crosswalk", _masters.master_crosswalk(_build.state_to_current(states)), layer="silver")
    return _masters.breed_master(states, crosswalk)


HISTORY_LINEAGE = {"_load_id": "load_id", "_row_id": "row_id"}


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw history with each distinct record once and a list of where it occurs.

    Stored as the bronze table ``compact_history``; fails if that would not give
    back every raw row.
    """
    history = breed_layers(spark, data_dir).bronze.select(*RAW_COLUMNS)
    compact = _stored(spark, "compact_history", _compact.compact_rows(history, RAW_VALUE_COLUMNS, HISTORY_LINEAGE), layer="bronze")
    _compact.require_same_rows(_compact.expand_rows(compact, HISTORY_LINEAGE), history)
    return compact


def traits_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits that a breed's texts mention but its own list lacks."""
    columns = ["id", "breed_name", "temperament_list", "description", "history"]
    return _recovery.traits_from_text(written(breed_layers(spark, data_dir).silver.select(*columns), "breed-texts"))


def measurement_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable measurements from older loads or the imperial texts, where the current one is not."""
    return _recovery.measurement_repair(_history(spark, data_dir))


# ----------------------------------------------------------------- checks


def check_raw_name_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose name is null (error)."""
    return _checks.check_raw_name_not_null(breed_layers(spark, data_dir))


def check_silver_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by more than one current breed (warning)."""
    return _checks.check_silver_duplicate_names(breed_layers(spark, data_dir))


def check_life_span_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breeds with life-span bounds outside 1..25 or inverted (error)."""
    return _checks.check_life_span_bounds(breed_layers(spark, data_dir))


def check_body_size_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breeds with non-positive or inverted weight or height (error)."""
    return _checks.check_body_size_bounds(breed_layers(spark, data_dir))


def check_temperament_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breeds without any temperament tag (error)."""
    return _checks.check_temperament_not_empty(breed_layers(spark, data_dir))


def check_gold_ids_in_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ids missing from the current state (error)."""
    return _checks.check_gold_ids_in_silver(shared_layers(spark, data_dir))


def check_silver_accounted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breeds not landing exactly once in accepted plus quarantined (error)."""
    return _checks.check_silver_accounted_once(shared_layers(spark, data_dir))


def check_attributes_breed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-table breed count differing from the dimension's (error)."""
    return _checks.check_attributes_breed_count(shared_layers(spark, data_dir))


def check_weight_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup labels outside the five allowed ones (error)."""
    return _checks.check_weight_class_labels(gold_layers(spark, data_dir))


def data_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 38 checks with severity, failures and status.

    The flagged current state is written once under the session's
    checkpoint root and every check reads it from there.
    """
    return _checks.data_check_report(shared_layers(spark, data_dir))


# ---------------------------------------------------------------- reports
def trait_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traits ranked by accepted breeds carrying them."""
    return _reports.trait_frequency(shared_layers(spark, data_dir))


def group_membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted breeds per group and how many belong to another group too."""
    return _reports.group_membership_counts(gold_layers(spark, data_dir))


def group_weight_class_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted breeds per (group, weight class)."""
    return _reports.group_weight_class_matrix(gold_layers(spark, data_dir))


def trait_share_by_weight_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each trait within each weight class."""
    return _reports.trait_share_by_weight_class(shared_layers(spark, data_dir))


def group_trait_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over- and under-represented traits per group."""
    return _reports.group_trait_lift(shared_layers(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined breeds per exclusion reason."""
    return _reports.quarantine_reason_counts(gold_layers(spark, data_dir))


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined breeds per exclusion reason as of every completed load."""
    return _audit.quarantine_reason_trend(_history(spark, data_dir), _runs(spark, data_dir))


def quarantine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds that each exclusion reason newly quarantined, released and holds, per completed load."""
    return _audit.quarantine_history(_history(spark, data_dir), _runs(spark, data_dir))


def duplicate_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared names with the id that keeps each and the ids that lose it."""
    return _reports.duplicate_name_report(shared_layers(spark, data_dir))


def unparsed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement texts present but without any number."""
    return _reports.unparsed_measurements(breed_layers(spark, data_dir))


def origin_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted breeds per country code with averages."""
    return _reports.origin_country_summary(gold_layers(spark, data_dir))


def trait_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted breeds per co-occurring trait pair."""
    return _reports.trait_pair_cooccurrence(gold_layers(spark, data_dir))


def similar_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five accepted breeds most like each one in temperament and size."""
    return _reports.similar_breeds(gold_layers(spark, data_dir))


def longest_lived_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten accepted breeds by predicted life span."""
    return _reports.longest_lived_breeds(gold_layers(spark, data_dir))


def family_cooccurring_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other traits of family-friendly breeds."""
    return _reports.family_cooccurring_traits(gold_layers(spark, data_dir))


def size_life_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight to life-span correlation on maxima and midpoints."""
    return _reports.size_life_correlation(gold_layers(spark, data_dir))


def life_span_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of life span on midpoint weight."""
    return _reports.life_span_regression(gold_layers(spark, data_dir))


def apartment_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and flagged breeds per group without fan-out."""
    return _reports.apartment_share_by_group(gold_layers(spark, data_dir))


def flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted breeds per suitability flag and their share."""
    return _reports.flag_share(gold_layers(spark, data_dir))


def text_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breeds mentioning each keyword in description or history."""
    return _reports.text_keyword_coverage(breed_layers(spark, data_dir))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, extremes and exact median of each parsed measurement."""
    return _reports.measure_profile(breed_layers(spark, data_dir))


def review_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule flags against the latest reviewer verdicts."""
    return _reports.review_label_agreement(gold_layers(spark, data_dir),
                                           read_table(spark, data_dir, "flag_reviews"))


def approx_distinct_breeds_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct breeds per raw load."""
    return _reports.approx_distinct_breeds_per_load(breed_layers(spark, data_dir))


def approx_top_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common traits of current breeds, from a sketch."""
    return _reports.approx_top_traits(breed_layers(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of each measurement."""
    return _reports.approx_measure_quantiles(breed_layers(spark, data_dir))


def review_sample_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible stratified sample of accepted breeds per weight class."""
    return _reports.review_sample_by_class(shared_layers(spark, data_dir))


# ------------------------------------------------------------------ audits


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_scan(spark, table_path(data_dir, "breed_history"))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds added, removed, changed and unchanged per completed load."""
    return _audit.snapshot_diff(_history(spark, data_dir), _runs(spark, data_dir))


def breed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a breed's merged value per field and load."""
    return _audit.breed_change_log(_history(spark, data_dir))


def breed_versions_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 versions of each breed's merged record."""
    return _audit.breed_versions_scd2(_history(spark, data_dir))


def current_state_as_of(spark: SparkSession, data_dir: str, load_id: str | None = None) -> DataFrame:
    """Current state after ``load_id``; by default after the previous
    completed load, the state the latest completed load replaced."""
    history = _history(spark, data_dir)
    bound = load_id if load_id is not None else _audit.previous_completed_load(history, _runs(spark, data_dir))
    return _audit.current_state_as_of(history, bound)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-load counts and the load log's status."""
    return _audit.load_summary(_history(spark, data_dir), _runs(spark, data_dir))


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stored more than once."""
    return _audit.repeated_raw_rows(_history(spark, data_dir))


def same_load_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds with several different rows in one load."""
    return _audit.same_load_conflicts(_history(spark, data_dir))


def null_rate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and shares per load and raw column."""
    return _audit.null_rate_by_load(_history(spark, data_dir))


def column_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last load carrying a value, per raw column."""
    return _audit.column_first_seen(_history(spark, data_dir))


def late_committed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads committed after a newer load."""
    return _audit.late_committed_loads(_runs(spark, data_dir))


def stale_breeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breeds absent from the latest completed snapshot."""
    return _audit.stale_breeds(shared_layers(spark, data_dir), _runs(spark, data_dir))


def failed_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of load attempts that never completed."""
    return _audit.failed_load_rows(_history(spark, data_dir), _runs(spark, data_dir))


def gold_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeds entering or leaving gold between the two latest completed loads."""
    return _audit.gold_dimension_changes(_history(spark, data_dir), _runs(spark, data_dir))


# ----------------------------------------------------------------- landing


def _landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files and records that cannot be loaded cleanly, with a reason."""
    return _landing.landing_quarantine(_landing_files(spark, data_dir))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed load: files, paths, unparseable files, records, ids, loaded flag."""
    return _landing.landing_inventory(_landing_files(spark, data_dir), _runs(spark, data_dir))


def _latest_landed_load(files: DataFrame):
    return files.agg(F.max("load_id")).scalar()


def export_snapshot_json(spark: SparkSession, data_dir: str, load_id: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write one landed load's nested records as JSON Lines and read them back.

    By default the latest landed load is exported to a new folder under the
    session's checkpoint root.
    """
    files = _landing_files(spark, data_dir)
    records = _landing.snapshot_records(files, load_id if load_id is not None else _latest_landed_load(files))
    out_dir = out_dir or scratch_folder(spark, "export-json")
    _exports.json_export(records, out_dir)
    return _exports.read_json_export(spark, out_dir, records.schema)


def export_snapshot_csv(spark: SparkSession, data_dir: str, load_id: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write one landed load as the 11-column CSV and read it back."""
    files = _landing_files(spark, data_dir)
    records = _landing.flat_snapshot_records(files, load_id if load_id is not None else _latest_landed_load(files))
    out_dir = out_dir or scratch_folder(spark, "export-csv")
    _exports.csv_export(records, out_dir)
    return _exports.read_csv_export(spark, out_dir, records.schema)


# ---------------------------------------------------------- reconciliation


def check_landed_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of completed loads that the raw history lacks or holds with other values."""
    return _reconcile.landed_but_not_in_history(_landing_files(spark, data_dir), _runs(spark, data_dir), _history(spark, data_dir))


def carried_forward_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current breed values that the source no longer delivers."""
    return _reconcile.carried_forward_values(_history(spark, data_dir))


def breed_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every breed id ever fetched ended up."""
    return _reconcile.breed_accounting(_landing_files(spark, data_dir), shared_layers(spark, data_dir))


def refresh_preview(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rows of each gold table that the pending landed loads would add, remove or change."""
    history, log = history_store(spark, data_dir, store_root)
    return _reconcile.refresh_preview(_landing_files(spark, data_dir), history, log)


# ------------------------------------------------------------------ writes


def history_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> tuple[RawHistory, LoadLog]:
    """The raw history and load log of ``data_dir`` as append-only stores.

    The tables in ``data_dir`` are read in place as the stores' base and are
    never written; appends and commits go under ``store_root`` (by default a
    new folder under the session's checkpoint root).
    """
    root = (store_root or scratch_folder(spark, "store")).rstrip("/")
    log = LoadLog(spark, f"{root}/load_runs", [table_path(data_dir, "load_runs")])
    history = RawHistory(spark, f"{root}/breed_history", [table_path(data_dir, "breed_history")])
    return history, log


def load_snapshot_append(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Append every pending landed load to the raw history; returns the appended rows."""
    history, log = history_store(spark, data_dir, store_root)
    return _build.append_pending_loads(_landing_files(spark, data_dir), history, log).rows


def layer_build(spark: SparkSession, data_dir: str, target: str = "dev", strict: bool = False) -> DataFrame:
    """Publish bronze and silver views and gold tables for ``target`` and report
    whether the data checks passed."""
    return _build.layer_build(spark, parquet_sql(table_path(data_dir, "breed_history")), target, strict)


def daily_refresh(spark: SparkSession, data_dir: str, store_root: str | None = None, strict: bool = False) -> DataFrame:
    """Append pending landed loads, then rebuild, publish and check prod."""
    history, log = history_store(spark, data_dir, store_root)
    return _build.daily_refresh(spark, _landing_files(spark, data_dir), history, log, strict)


def merge_landed_into_current(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Upsert landed and appended loads into the stored current state.

    ``store_root`` is the folder that the append job uses. When it holds no
    state yet, one is first built from the full raw history.
    """
    root = (store_root or scratch_folder(spark, "store")).rstrip("/")
    history, log = history_store(spark, data_dir, root)
    state = _build.CurrentStateStore(spark, f"{root}/current_state")
    if state.read_state() is None:
        state.initialize(history)
    return _build.merge_landed_into_current(_landing_files(spark, data_dir), state, history, log)


# ------------------------------------------------------------------ graphs


def breed_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ids that likely describe the same breed, clustered transitively."""
    return _graphs.breed_identity_clusters(shared_layers(spark, data_dir))


def trait_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trait communities on the co-occurrence graph of accepted breeds."""
    return _graphs.trait_communities(shared_layers(spark, data_dir))


# ------------------------------------------------------------------ models


def family_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family suitability learned from reviewer verdicts, for every accepted breed."""
    return _models.flag_model(shared_layers(spark, data_dir), read_table(spark, data_dir, "flag_reviews"),
                              "good_for_families", "p_family", "predicted_family")


def apartment_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment suitability learned from reviewer verdicts, for every accepted breed."""
    return _models.flag_model(shared_layers(spark, data_dir), read_table(spark, data_dir, "flag_reviews"),
                              "good_for_apartments", "p_apartment", "predicted_apartment")


def weight_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted maximum weight and class for accepted breeds without a parsed weight."""
    return _models.impute_missing_weights(shared_layers(spark, data_dir))


def trait_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments of accepted breeds by traits and size."""
    return _models.trait_profile_clusters(shared_layers(spark, data_dir))


def weight_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted breeds whose weight class changed between the two latest completed loads."""
    return _audit.weight_class_transitions(_history(spark, data_dir), _runs(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns that start or stop carrying values from one load to the next."""
    return _audit.schema_drift_report(_history(spark, data_dir), _runs(spark, data_dir))
