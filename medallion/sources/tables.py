"""Reading the dataset's Parquet tables by name under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def history_scan(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read every load of a raw history unchanged: the bronze layer.

    ``mergeSchema`` makes columns added by later loads appear, null in older
    rows. Files are found recursively without partition inference, so a load
    id is never re-typed from a folder name.
    """
    if isinstance(paths, str):
        paths = [paths]
    return (spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
            .parquet(*paths))
