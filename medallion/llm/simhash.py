"""Near-duplicate documents by SimHash, linked through deletion variants.

Fingerprints within d bits of each other, cut into enough segments, agree in
one segment up to a single bit. Every segment is therefore indexed once per
bit with that bit removed, and fingerprints that share such a variant are
compared in full. For three bits, two segments of 32 bits are enough, so a
variant still holds 31 bits and chance matches stay rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from medallion.llm.common import keep, slices
from medallion.operators.graph import connected_components_by_keys

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SMALL_RUN = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash over word shingles, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words than ``shingle`` has its whole sequence as the only
    shingle. A bit is set if more than half of the shingles' XXH64 values (seed
    42) have it.
    """
    words = (text or "").translate(_FOLD).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    grams = map(" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), dtype=">u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


_FOLD = str.maketrans(UPPER + "\t\n\x0b\x0c\r", LOWER + " " * 5)


def fingerprints(documents: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = np.array([fingerprint(t, shingle) for t in part.column(1).to_pylist()], dtype=np.uint64)
            yield pa.record_batch([part.column(0), pa.array(values.view(np.int64))], names=["doc_id", "_fp"])

    return documents.select("doc_id", F.col(text)).mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, _fp bigint")


def _links(keys: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """Pairs within ``distance`` bits that connect what is linked inside each run of equal keys.

    Short runs yield every linked pair. A long run yields a spanning forest, so
    thousands of near copies make as many pairs as copies, not their square.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= SMALL_RUN, sizes)
    found = []
    for gap in range(1, min(SMALL_RUN, int(sizes.max(initial=1)))):
        same = (keys[gap:] == keys[:-gap]) & small[gap:]
        a, b = values[:-gap][same], values[gap:][same]
        near = (np.bitwise_count(a ^ b) <= distance) & (a != b)
        found.append(np.stack([a[near], b[near]], axis=1))
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN]):
        rest = np.unique(values[start:start + size])
        while len(rest) > 1:
            seed, rest = rest[0], rest[1:]
            queue = [seed]
            while queue and len(rest):
                near = np.bitwise_count(rest ^ queue.pop()) <= distance
                linked, rest = rest[near], rest[~near]
                found.append(np.stack([np.full(len(linked), seed), linked], axis=1))
                queue.extend(linked)
    pairs = np.concatenate(found) if found else np.empty((0, 2), dtype=np.uint64)
    return np.unique(pairs, axis=0)


def linked_fingerprints(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (_a, _b) of fingerprints that connect everything within ``distance`` bits.

    Two fingerprints belong to one component of these pairs exactly if a chain
    of fingerprints, each within ``distance`` bits of the next, joins them.
    """
    segments = distance // 2 + 1
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    variants = []
    for low, high in zip(edges, edges[1:]):
        part = f"(shiftrightunsigned(_fp, {low}) & {(1 << (high - low)) - 1 if high - low < 64 else -1}L)"
        variants.append(f"transform(sequence({low}, {high - 1}), bit -> struct(bit, {part} & ~shiftleft(1L, bit - {low}) as rest))")
    index = distinct.select("_fp", F.explode(F.expr(f"concat({', '.join(variants)})")).alias("_key")) \
        .select("_fp", F.xxhash64("_key.bit", "_key.rest").alias("_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by key. The last run of a batch may go on in the next one.
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def out(pairs: np.ndarray) -> pa.RecordBatch:
            both = np.ascontiguousarray(pairs).view(np.int64)
            return pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["_a", "_b"])

        for batch in batches:
            k, v = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(k):
                continue
            waiting.append((k, v))
            if k[0] == k[-1] and waiting[0][0][-1] == k[0]:
                continue
            keys, values = (np.concatenate(x) for x in zip(*waiting))
            cut = np.searchsorted(keys, keys[-1])
            if cut:
                yield out(_links(keys[:cut], values[:cut], distance))
            waiting = [(keys[cut:], values[cut:])]
        if waiting:
            keys, values = (np.concatenate(x) for x in zip(*waiting))
            yield out(_links(keys, values, distance))

    # A hashed key may join two variants; the comparison of whole fingerprints settles it.
    return index.repartition("_key").sortWithinPartitions("_key").select("_key", "_fp") \
        .mapInArrow(run, "_a bigint, _b bigint").distinct()


def near_duplicates(documents: DataFrame, text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``distance`` or fewer differing bits.

    Returns one row per document: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id that a chain of links reaches, its own
    included. Texts without words (null and empty ones too) have fingerprint
    zero and are linked like any other. Exact copies share one fingerprint,
    which is indexed once, so large groups of copies cost nothing extra.
    """
    marked = keep(fingerprints(documents, text, shingle), "fingerprints")
    distinct = marked.groupBy("_fp").agg(F.min("doc_id").alias("_first"))
    pairs = keep(linked_fingerprints(distinct.select("_fp"), distance), "fingerprint-links")
    members = pairs.select(F.col("_b").alias("_fp"), F.col("_a").alias("_star")) \
        .unionByName(pairs.select(F.col("_a").alias("_fp"), F.col("_a").alias("_star")))
    groups = connected_components_by_keys(members, "_fp", "_star")
    named = distinct.join(groups, "_fp", "left").withColumn("_group", F.coalesce("component", "_fp"))
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    of_fingerprint = named.join(smallest, "_group").select("_fp", "component_id")
    return marked.join(of_fingerprint, "_fp").select(
        "doc_id", F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")
