"""Ingesting landed payload files into the raw history as they arrive.

Each micro-batch appends the records of its new files, together with their
paths and the rejected files, in one commit. A replayed batch finds its paths
taken, so every path is ingested once across restarts. A load counts as
completed only when the caller says that all its files have landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from medallion.plans.build import SCHEMA_NAME
from medallion.plans.ingest import ingest, pending_files
from medallion.sources.store import ATTEMPT, LoadLog, RawHistory


def start_landing_ingest(landing_stream: DataFrame, history: RawHistory, log: LoadLog, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append landed files to the history as they arrive."""
    columns = history.columns()  # read once; each batch adds its new ones

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal columns
        files = pending_files(batch, history, log).persist()
        try:
            if not files.isEmpty():
                columns = ingest(files, history, columns)
        finally:
            files.unpersist()

    writer = landing_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def finish_loads(history: RawHistory, log: LoadLog, load_ids: list[str] | None = None) -> None:
    """Mark streamed loads completed, by default all, once their last file was ingested.

    Until then the batch append job also takes files of these loads that the stream has not read.
    """
    paths = history.tables.read("paths")
    if paths is not None:
        streamed = {r["load_id"] for r in paths.where("load_id is not null").select("load_id").distinct().collect()}
        log.complete(streamed if load_ids is None else streamed & set(load_ids), SCHEMA_NAME, history.columns())


def streamed_rows(history: RawHistory) -> DataFrame:
    """The rows appended to the history."""
    rows = history.appended()
    return history.read().limit(0) if rows is None else rows.drop(ATTEMPT)
