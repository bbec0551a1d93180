"""Credentials in texts, told apart from copied examples by who else has them.

A string that looks like a credential is harmless when it comes from a
tutorial: then many owners carry the very same value. A value that only one
owner has is likely live. The operator finds candidates per text, hashes
their values, counts distinct repositories and owners per hash over the whole
corpus, and classes every candidate by those counts. Everything is built-in
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from medallion.llm.common import keep

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run that is long enough is found whole from its first character on, so the
# length can be part of these two patterns.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# A bare token: a long run that holds a digit, a lower-case and a capital letter.
BARE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "bare")


def _matches(text: Column, kind: str, pattern: str, value_group: int = 0) -> Column:
    """Every match of ``pattern`` as (rank of the kind, number, gap before it, size, value), in code points.

    ``value_group`` is the credential itself. The pieces between matches and the
    matches alternate, so running sums of gaps and sizes give the offsets.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else whole
    parts = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    found = F.transform(F.filter(parts, lambda p: p["whole"].isNotNull()), lambda p, i: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), i.alias("nth"), p["gap"].alias("gap"), F.length(p["whole"]).alias("size"), p["value"].alias("value")))
    return F.when(F.size(whole) > 0, found).otherwise(F.array().cast("array<struct<rank:int,nth:int,gap:int,size:int,value:string>>"))


def _spans(matched: DataFrame) -> DataFrame:
    """A row per span: start, rank, end and value; bare tokens that touch another span are left out.

    Works on rows per match, sorted within their document, so the time grows with
    the number of matches.
    """
    here = Window.partitionBy("doc_id")
    end = F.sum(F.col("_m.gap") + F.col("_m.size")).over(Window.partitionBy("doc_id", "_m.rank").orderBy("_m.nth")).cast("int")
    value, bare = F.col("value"), F.col("rank") == KINDS.index("bare")
    long_enough = (F.col("rank") != KINDS.index("assign")) | (F.length(value) >= 6)
    mixed = ~bare | (value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]"))
    placed = matched.select("doc_id", "_repository", "_owner", F.explode("_matches").alias("_m")).repartition("doc_id") \
        .withColumn("end", end).select("doc_id", "_repository", "_owner", (F.col("end") - F.col("_m.size")).alias("start"), "_m.rank", "end", "_m.value") \
        .where(long_enough & mixed)
    so_far = lambda *order: here.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(F.when(~bare, F.col("end"))).over(so_far("start", "rank"))
    ahead = F.min(F.when(~bare, F.col("start"))).over(so_far(F.desc("start"), F.desc("rank")))
    touches = (F.coalesce(reached, F.lit(0)) > F.col("start")) | F.coalesce(ahead < F.col("end"), F.lit(False))
    return placed.withColumn("_touches", touches).where(~bare | ~F.col("_touches")) \
        .select("doc_id", "_repository", "_owner", F.struct("start", "rank", "end", "value").alias("span"))


def _render(spans: Column) -> Column:
    kind = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["rank"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, repository: str, owner: str, text: str = "text",
                 example_owners: int = 3) -> DataFrame:
    """Credential candidates per document, classed by corpus-wide ownership.

    ``documents`` needs unique, non-null values in ``doc_id``; ``repository``
    and ``owner`` name the columns that say where a text lives and who owns it.
    Returns one row per document, null and empty texts included (they have no
    spans; a null text counts as empty), with

    - ``base``: spans (start, rank of the kind, end, value) of assignments,
      access keys and hexadecimal keys;
    - ``added``: bare tokens that touch no base span and that fewer than
      ``example_owners`` owners hold, so they are not a copied example;
    - ``n_live`` and ``n_example``: how many base and added spans hold a value of
      fewer than ``example_owners`` owners, and of at least as many;
    - ``max_repositories``: the most repositories that share one of its values.

    A null owner or repository counts as one more owner or repository. Values
    are compared by SHA-256, and counts are summed per owner before they meet,
    so a value that a third of the corpus repeats stays cheap.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    matches = F.concat(_matches(body, "assign", ASSIGN, value_group=2), _matches(body, "access", ACCESS),
                       _matches(body, "hex", HEX), _matches(body, "bare", BARE))
    matched = keep(documents.select("doc_id", F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("_repository"),
                                    F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"), matches.alias("_matches")),
                   "secret-candidates")
    each = keep(_spans(matched.where(F.size("_matches") > 0)).withColumn("_hash", F.sha2(F.col("span.value"), 256)), "secret-spans")
    # Distinct owners: one row per (value, owner) first, then one per value.
    owned = each.groupBy("_hash", "_repository", "_owner").agg(F.lit(1).alias("_one")) \
        .groupBy("_hash", "_owner").agg(F.count("*").alias("_repositories")) \
        .groupBy("_hash").agg(F.count("*").alias("_owners"), F.sum("_repositories").alias("_repositories"))
    classed = each.join(owned, "_hash").withColumn("_live", F.col("_owners") < example_owners) \
        .withColumn("_base", F.col("span.rank") < KINDS.index("bare")).where("_base or _live")
    per_document = classed.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("_base"), F.col("span"))).alias("base"), F.collect_list(F.when(~F.col("_base"), F.col("span"))).alias("added"),
        F.count_if("_live").alias("n_live"), F.count_if(~F.col("_live")).alias("n_example"), F.max("_repositories").alias("max_repositories"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,value:string>>")
    return matched.select("doc_id").join(per_document, "doc_id", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_live", "n_example", "max_repositories")])


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans, and all spans as text.

    A span reads ``kind:start:end`` (code points, end exclusive); spans are
    ordered by start, then by kind, and joined by commas.
    """
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_render(F.col("base")), 256).alias("base_sha256"), _render(F.concat("base", "added")).alias("spans"),
        "n_live", "n_example", "max_repositories")
