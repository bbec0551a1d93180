"""How the sources of a language differ in the words they use.

Terms are counted where the texts are: a batch is one long row of bytes, terms of
up to eight or sixteen bytes become one or two 64-bit words, and a radix sort
brings equal ones together. Longer terms are sorted as bytes, in buckets of
similar length. The few counts that remain meet in Spark, and a symmetric
chi-square distance compares every two sources, and each source with its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from medallion.llm.common import keep, slices

BATCH = 4 << 20  # bytes of text sorted at once
# ASCII letters in lower case and all bytes of other characters; everything else separates terms.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by their 64-bit words, the first word leading: one counting pass per 16 bits."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_terms(texts: list[bytes], groups: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """Per group and term of these texts: (groups, terms, occurrences, texts with it), in a few parts."""
    by_group = np.argsort(groups, kind="stable")
    groups = groups[by_group]
    texts = [texts[i] for i in by_group]
    data = FOLDED[np.frombuffer(b"\0" + b"\0".join(texts) + bytes(17), np.uint8)]
    edges = np.flatnonzero((data[1:] > 0) != (data[:-1] > 0)) + 1
    start, size = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts]), start, side="right") - 1
    every_eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))  # eight bytes from every place on

    def word(at: np.ndarray, length: np.ndarray) -> np.ndarray:
        spare = (64 - 8 * np.minimum(length, 8)).astype(np.uint64)
        return every_eight[at].astype(np.uint64) >> spare << spare

    raw = data.tobytes()
    low = 0
    for high in [8, 16] + [2 ** k for k in range(5, int(size.max(initial=0)).bit_length() + 1)]:
        own = np.flatnonzero((size > low) & (size <= high))
        low = high
        if not len(own):
            continue
        at, length = start[own], size[own]
        if high <= 16:
            keys = [word(at, length)] + ([word(at + 8, length - 8)] if high == 16 else [])
            order = _radix_order(keys)
        else:
            keys = [np.array([raw[a:a + n] for a, n in zip(at.tolist(), length.tolist())], f"S{high}")]
            order = np.argsort(keys[0], kind="stable")
        # Equal terms are in the order of their texts, and so in that of the groups.
        keys, doc = [k[order] for k in keys], text[own][order]
        group = groups[doc]
        fresh = np.r_[True, np.any([k[1:] != k[:-1] for k in keys] + [group[1:] != group[:-1]], axis=0)]
        runs = np.flatnonzero(fresh)
        docs = np.add.reduceat(fresh | np.r_[True, doc[1:] != doc[:-1]], runs, dtype=np.int64)
        first = order[runs]
        terms = [raw[a:a + n] for a, n in zip(at[first].tolist(), length[first].tolist())]
        yield group[runs], terms, np.diff(np.r_[runs, len(fresh)]), docs


def shares(count: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 kept)), without leaving 64 bits for totals below 10^15."""
    whole = total + 2 * kept
    out, left = np.divmod(count + 2, whole)
    for _ in range(3):
        more, left = np.divmod(left * 1000, whole)
        out = out * 1000 + more
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def audit_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the vocabularies of all sources, language by language.

    ``documents`` has text, lang and source; nulls count as "". A language keeps
    the terms that ``least_documents`` of its documents hold. Shares of terms are
    whole billionths, two occurrences added to each, so results are exact. Returns
    (lang, source, part, item, value, rank):

    - part ``pair``: item is another source of the language, value their distance
      over all kept terms, the most distant source first;
    - part ``term``: item is a term that the source uses more than its language
      does, value its part in their distance; the ``top_terms`` first ones.

    Ties go by item. A source without terms is compared like any other, and the
    distance is 0 in a language that keeps no term. An empty table gives no rows.
    There is one result row per pair of sources, so sources are taken to be few
    enough for that; their names and totals travel with the tasks.
    """
    spark = documents.sparkSession
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    read = documents.select(empty("lang"), empty("source"), empty("text"))
    groups = [tuple(r) for r in read.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    number = {g: i for i, g in enumerate(groups)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "group", "term", "n", "docs"]

        def counted(texts: list[bytes], own: list[int]) -> Iterator[pa.RecordBatch]:
            for group, terms, n, docs in count_terms(texts, np.array(own)):
                langs = pa.array([g[0] for g in groups], pa.string()).take(pa.array(group))
                yield pa.record_batch([langs, pa.array(group.astype(np.int32)), pa.array(terms, pa.binary()).cast(pa.string()),
                                       pa.array(n), pa.array(docs)], names=names)

        texts, own, size = [], [], 0
        for batch in slices(batches):
            columns = (batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist())
            for lang, source, text in zip(*columns):
                texts.append(text)
                own.append(number[lang, source])
                size += len(text)
                if size >= BATCH:
                    yield from counted(texts, own)
                    texts, own, size = [], [], 0
        if texts:
            yield from counted(texts, own)

    counts = read.mapInArrow(count, "lang string, group int, term string, n bigint, docs bigint") \
        .groupBy("lang", "group", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One short list per term: at most one entry per source.
    kept = keep(counts.groupBy("lang", "term").agg(F.sum("docs").alias("_docs"), F.collect_list(F.struct("group", "n")).alias("_counts"))
                .where(F.col("_docs") >= least_documents).select("lang", "term", F.col("_counts.group").alias("groups"), F.col("_counts.n").alias("counts")), "kept-terms")
    vocabulary = {r[0]: r[1] for r in kept.groupBy("lang").count().collect()}
    totals = np.zeros(len(groups), np.int64)
    for r in kept.select(F.explode(F.arrays_zip("groups", "counts")).alias("_c")).groupBy("_c.groups").agg(F.sum("_c.counts")).collect():
        totals[r[0]] = r[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = {lang: np.array([i for i, g in enumerate(groups) if g[0] == lang]) for lang in vocabulary}
        apart = {lang: np.zeros((len(m), len(m)), np.int64) for lang, m in members.items()}
        best: dict[int, list[tuple[int, str]]] = {}
        for batch in batches:
            langs, terms, of, n = (c.to_pylist() for c in batch.columns)
            for lang in set(langs):
                rows = [i for i, own in enumerate(langs) if own == lang]
                own = members[lang]
                found = np.zeros((len(rows), len(own)), np.int64)
                at = np.repeat(np.arange(len(rows)), [len(of[i]) for i in rows])
                found[at, np.searchsorted(own, np.concatenate([of[i] for i in rows]))] = np.concatenate([n[i] for i in rows])
                p = shares(found, totals[own], vocabulary[lang])
                for i in range(len(own)):
                    apart[lang][i] += distance(p, p[:, i:i + 1]).sum(axis=0)
                q = shares(found.sum(axis=1, keepdims=True), int(totals[own].sum()), vocabulary[lang])
                value = np.where((found > 0) & (p > q), distance(p, q), -1)
                for i, group in enumerate(own.tolist()):
                    some = value[:, i]
                    least = np.partition(some, -top_terms)[-top_terms] if len(some) > top_terms else 0
                    some = [(-int(some[r]), terms[rows[r]]) for r in np.flatnonzero(some >= max(0, least))]
                    best[group] = sorted(best.get(group, []) + some, key=lambda b: (b[0], b[1].encode()))[:top_terms]
        out = [(int(own[i]), int(own[j]), None, int(apart[lang][i, j]))
               for lang, own in members.items() for i in range(len(own)) for j in range(len(own)) if i != j]
        out += [(group, None, term, -value) for group, found in best.items() for value, term in found]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string(), pa.int64()))],
                              names=["_group", "_other", "item", "value"])

    compared = keep(kept.mapInArrow(compare, "_group int, _other int, item string, value bigint"), "source-distances")
    names = spark.createDataFrame([(i, *g) for i, g in enumerate(groups)], "_group int, lang string, source string")
    others = names.select(F.col("_group").alias("_other"), "lang", F.col("source").alias("item"))
    distances = compared.where("_other is not null").groupBy("_group", "_other").agg(F.sum("value").alias("value"))
    pairs = names.join(others, "lang").where("_group != _other").join(distances, ["_group", "_other"], "left") \
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    terms = compared.where("_other is null").join(names, "_group").select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.unionByName(terms).withColumn("rank", F.row_number().over(order)) \
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
