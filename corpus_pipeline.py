"""From raw documents to packed training sequences, as a chain of stages.

Each stage takes the documents that the one before kept, is written as Parquet
and read again, so a stage that fails or loses executors starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from medallion.llm.decontamination import find_leaks
from medallion.llm.lines import dedup_lines
from medallion.llm.packing import pack
from medallion.llm.quality import learn_ranking, rank_documents
from medallion.llm.queries import tokenizer_file
from medallion.llm.simhash import near_duplicates
from medallion.session import scratch_folder
from medallion.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking keeps; it learns from the labelled ones among them."""
    ranking = learn_ranking(docs, read_table(spark, sf_dir, "labels"))
    rejected = rank_documents(docs, ranking).where("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    name = "kept"
    while name in docs.columns:
        name += "_"
    # The counts of lines would replace columns of their names, so those stay away and come back.
    own = {c: f"{c}_of_{name}" for c in ("n_lines", "n_dropped") if c in docs.columns}
    kept = dedup_lines(docs.withColumnsRenamed(own), kept=name)
    changed = {"text": F.col(name), "n_chars": F.length(name).cast("bigint")}
    return kept.select(*[changed.get(c, F.col(own.get(c, c))).alias(c) for c in docs.columns])


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; rows without an id stay."""
    others = near_duplicates(docs, shingle=3, distance=3).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 4096."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_common_lines),
    ("simhash near-duplicates", one_per_group),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
