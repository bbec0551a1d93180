"""Maintaining history-derived tables while raw rows arrive as a stream.

The current state is a streaming aggregation by id (newest non-null value
per field, ordered by load and row id) kept in Spark's state store; rows of
an older load arriving late never override a newer value because the
ordering, not arrival, decides. Each micro-batch's updated ids go to an
idempotent sink, and readers take each id's latest emitted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from medallion.operators.checks import check_unique
from medallion.operators.history import latest_row, latest_value_exprs
from medallion.plans import breeds
from medallion.plans.breeds import HISTORY_ORDER, KEY, LOAD_ID, MERGED_FIELDS, ROW_ID
from medallion.sources.store import ATTEMPT, CommittedTables


def write_batch(sink: CommittedTables, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Commit the tables of one micro-batch; a batch that is replayed changes nothing."""
    sink.write({name: rows.withColumn("_batch_id", F.lit(batch_id).cast("bigint")) for name, rows in tables.items()},
               key=f"batch-{batch_id}")


def current_state_updates(history_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: merged fields and newest lineage per id."""
    h = breeds.optional_columns(history_stream, {f: "string" for f in MERGED_FIELDS})
    order = F.struct(*[F.col(c) for c in HISTORY_ORDER])
    return h.groupBy(KEY).agg(*latest_value_exprs(MERGED_FIELDS, HISTORY_ORDER), F.max(order).alias("_newest"))


def start_current_state(history_stream: DataFrame, sink_root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Run the current-state aggregation in update mode into a batch sink."""
    sink = CommittedTables(history_stream.sparkSession, sink_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(sink, batch_id, {"state": batch})

    writer = current_state_updates(history_stream).writeStream.outputMode("update") \
        .option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_current_state(spark: SparkSession, sink_root: str) -> DataFrame:
    """The current-state layer from the sink: each id's latest emitted state."""
    emitted = CommittedTables(spark, sink_root).read("state").drop(ATTEMPT)
    newest = latest_row(emitted, [KEY], ["_batch_id"], [c for c in emitted.columns if c != KEY])
    merged = newest.select(KEY, *MERGED_FIELDS, F.col("_newest")[LOAD_ID].alias(LOAD_ID),
                           F.col("_newest")[ROW_ID].alias(ROW_ID))
    return breeds.parse_current(merged)


def duplicate_names(spark: SparkSession, sink_root: str) -> DataFrame:
    """Names carried by more than one current breed, from the streamed state."""
    return check_unique(read_current_state(spark, sink_root), "breed_name")


def start_load_metrics(history_stream: DataFrame, sink_root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, write partial row counts per load and the distinct
    (load, id) pairs seen; readers add them up."""
    sink = CommittedTables(history_stream.sparkSession, sink_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_if(F.col("name").isNull()).alias("null_name_rows"))
        pairs = batch.where(F.col(KEY).isNotNull()).select(LOAD_ID, KEY).distinct()
        write_batch(sink, batch_id, {"partial": partial, "pairs": pairs})

    writer = history_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_load_metrics(spark: SparkSession, sink_root: str) -> DataFrame:
    """Rows, distinct ids and rows without a name per load, over all batches."""
    sink = CommittedTables(spark, sink_root)
    rows = sink.read("partial").groupBy(LOAD_ID).agg(F.sum("rows").alias("rows"), F.sum("null_name_rows").alias("null_name_rows"))
    ids = sink.read("pairs").select(LOAD_ID, KEY).distinct().groupBy(LOAD_ID).agg(F.count(F.lit(1)).alias("distinct_ids"))
    return rows.join(ids, LOAD_ID, "left").select(
        F.col(LOAD_ID).alias("load_id"), F.col("rows").cast("bigint"),
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("distinct_ids"),
        F.col("null_name_rows").cast("bigint"))
