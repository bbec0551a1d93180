"""Publishing layers to the session catalog: namespaces, views and tables.

Tables are written to a new folder per build and then pointed to, so a
reader never sees a half-written table and older builds stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def namespace(layer: str, target: str = "dev", base: str = "dog_breeds") -> str:
    """``<base>_<layer>`` for prod, with ``_dev`` appended for any other target."""
    name = f"{base}_{layer}"
    return name if target == "prod" else f"{name}_dev"


def ensure_namespace(spark: SparkSession, ns: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
    return spark.catalog.getDatabase(ns).locationUri.rstrip("/")


def publish_view(spark: SparkSession, ns: str, name: str, sql: str) -> str:
    ensure_namespace(spark, ns)
    spark.sql(f"CREATE OR REPLACE VIEW `{ns}`.`{name}` AS {sql}")
    return f"{ns}.{name}"


def publish_table(spark: SparkSession, ns: str, name: str, df: DataFrame) -> str:
    """Write ``df`` to a fresh folder, then point the table ``ns.name`` at it.

    An existing table with the same columns is pointed to the new folder in one
    step, so readers always find it. The table is external: older builds keep
    their files.
    """
    location = ensure_namespace(spark, ns)
    path = f"{location}/{name}/build-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(f"`{ns}`.`{name}`"):
        if spark.table(f"`{ns}`.`{name}`").dtypes == df.dtypes:
            spark.sql(f"ALTER TABLE `{ns}`.`{name}` SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"`{ns}`.`{name}`")
            return f"{ns}.{name}"
        spark.sql(f"DROP TABLE `{ns}`.`{name}`")
    spark.sql(f"CREATE TABLE `{ns}`.`{name}` USING parquet LOCATION '{path}'")
    return f"{ns}.{name}"


def publish_layers(spark: SparkSession, views: dict, tables: dict, target: str = "dev") -> list[tuple[str, str, str]]:
    """Publish views (``{name: (layer, sql)}``) and tables (``{name: (layer, df)}``)
    under the namespaces of ``target``; returns (namespace, name, kind)."""
    out = []
    for name, (layer, sql) in views.items():
        ns = namespace(layer, target)
        publish_view(spark, ns, name, sql)
        out.append((ns, name, "view"))
    for name, (layer, df) in tables.items():
        ns = namespace(layer, target)
        publish_table(spark, ns, name, df)
        out.append((ns, name, "table"))
    return out
