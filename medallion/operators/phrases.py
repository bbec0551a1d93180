"""Finding many known phrases in many texts by equality joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

WORD_CHARACTER = r"\p{L}\p{Nd}"  # Unicode letters and decimal digits


def word_count(phrase: Column | str) -> Column:
    """How many words a phrase has."""
    return F.regexp_count(F.col(phrase) if isinstance(phrase, str) else phrase, F.lit(f"[{WORD_CHARACTER}]+"))


def phrases_of(text: Column, sizes: Sequence[int]) -> Column:
    """The distinct runs of whole words of ``text`` that have one of ``sizes`` words.

    What stands between the words of a run stays as it is, so a hyphen is no
    space. A null text has no phrases.
    """
    # Words and what lies between them take turns, beginning with a word.
    pieces = F.regexp_extract_all(F.regexp_replace(text, f"^[^{WORD_CHARACTER}]+", ""),
                                  F.lit(f"[{WORD_CHARACTER}]+|[^{WORD_CHARACTER}]+"), F.lit(0))
    none = F.array().cast("array<string>")

    def runs(pieces: Column, words: int) -> Column:
        span = 2 * words - 1
        starts = F.sequence(F.lit(1), F.size(pieces) - (span - 1), F.lit(2))
        return F.when(F.size(pieces) >= span, F.transform(starts, lambda at: F.array_join(F.slice(pieces, at, span), ""))).otherwise(none)

    if not sizes:
        return none
    # As the variable of a function the pieces are cut once per text; used directly, once per run.
    return F.transform(F.array(pieces), lambda cut: F.array_distinct(F.concat(*[runs(cut, n) for n in sizes])))[0]


def mentioned_phrases(rows: DataFrame, keys: Sequence[str], texts: Sequence[str], known: DataFrame, phrase: str,
                      except_for: str | None = None) -> DataFrame:
    """Which ``known`` phrases the texts of each row hold as whole words, ignoring case.

    Texts are cut into runs of as many words as known phrases have, and the runs
    are joined with the phrases, so the work grows with the texts and not with
    texts times phrases. ``known`` has distinct lower-case values in ``phrase``.
    Phrases in the row's own list ``except_for`` are left out. Returns the keys,
    the phrase and one boolean ``in_<text>`` per text, true in at least one.
    """
    sizes = sorted(r[0] for r in known.select(word_count(phrase)).distinct().collect() if r[0])
    own = F.coalesce(F.col(except_for), F.array().cast("array<string>")) if except_for else F.array().cast("array<string>")

    def runs_in(text: str) -> Column:
        where = [F.lit(text == other).alias(f"in_{other}") for other in texts]
        new = F.array_except(phrases_of(F.lower(F.coalesce(F.col(text), F.lit(""))), sizes), own)
        return F.transform(new, lambda run: F.struct(run.alias(phrase), *where))

    runs = rows.select(*keys, F.explode(F.concat(*map(runs_in, texts))).alias("_run")).select(*keys, "_run.*")
    return runs.join(known.select(phrase), phrase).groupBy(*keys, phrase).agg(*[F.max(f"in_{t}").alias(f"in_{t}") for t in texts])
