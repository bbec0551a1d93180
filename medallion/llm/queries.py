"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession, functions as F

from medallion.llm.common import fold_of
from medallion.llm.decontamination import find_leaks
from medallion.llm.divergence import audit_sources
from medallion.llm.pages import extract_main_text
from medallion.llm.language import identify_languages, language_prototypes
from medallion.llm.lines import dedup_lines
from medallion.llm.mixing import mix_sources
from medallion.llm.packing import pack
from medallion.llm.quality import learn_ranking, rank_documents
from medallion.llm.credentials import find_secrets, secret_digest
from medallion.llm.simhash import near_duplicates
from medallion.llm.topk import all_finite, top_inner_products
from medallion.llm.toxicity import learn_lexicon, score_toxicity
from medallion.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _with_fold(scored: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scored.select("doc_id", (fold_of("doc_id", folds) == held_out).alias("held_out"),
                         *[c for c in scored.columns if c != "doc_id"])


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document; every document is a repository of its own, its source the owner."""
    return secret_digest(find_secrets(read_table(spark, folder, "documents"), repository="doc_id", owner="source"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"), min_documents=10) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    lexicon = learn_lexicon(documents, labels.where(fold_of("doc_id", 5) != 0))
    return _with_fold(score_toxicity(documents, lexicon), 5, 0)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in three is held out of training."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ranking = learn_ranking(documents, labels.where(fold_of("doc_id", 3) != 1))
    return _with_fold(rank_documents(documents, ranking), 3, 1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, over components in steps of 1/256."""
    # Rounding down gives a whole number even for NaN and infinity, so vectors with those are left out before it.
    vectors = read_table(spark, folder, "embeddings").where(all_finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in sequences of 4096."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also reworded."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return near_duplicates(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in five is held out of training."""
    documents = read_table(spark, folder, "documents")
    prototypes = language_prototypes(documents.where(fold_of("doc_id", 5) != 0).select("text", "lang"))
    return _with_fold(identify_languages(documents, prototypes), 5, 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix takes of every document; sources weigh 5, 2 and 1 in turn, by name, the unnamed one last."""
    documents = read_table(spark, folder, "documents")
    names = sorted((r[0] for r in documents.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    mix = mix_sources(documents, dict(zip(names, cycle((5, 2, 1)))))
    taken = mix.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mix.documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that tell each one."""
    return audit_sources(read_table(spark, folder, "documents"))
