"""File exports of records: JSON Lines and CSV.

Both write a folder of part files in parallel; reading the folder back
gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def json_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write UTF-8 JSON Lines, writing null fields instead of omitting them."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def read_json_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def csv_lines(df: DataFrame) -> DataFrame:
    """One text row per CSV record, in the order of the records.

    Each partition starts with the header row, so every part file has one, and
    one more partition holds only the header, so an empty export has it too.
    Fields are quoted only when they hold a comma, a quote or a line break,
    inner quotes are doubled, null and "" are empty, and text is otherwise
    kept exactly (an embedded line break is not rewritten).
    """
    def field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        return F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))) \
            .otherwise(text)

    header = F.concat_ws(",", *[field(F.lit(c)) for c in df.columns])
    # The low 33 bits of this id number the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    line = F.concat_ws(",", *[field(df[f"`{c}`"]) for c in df.columns])
    lines = df.select(F.when(first, F.concat(header, F.lit("\r\n"), line)).otherwise(line).alias("value"))
    return df.sparkSession.range(1, numPartitions=1).select(header.alias("value")).unionByName(lines)


def csv_export(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV part files, each with one header row, lines ending in CR LF."""
    csv_lines(df).write.mode(mode).option("lineSep", "\r\n").text(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
