"""Getting back what current breeds lack: traits from free texts, and lost measurements."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from medallion.functions.text import text_max_number, text_min_number, whole_number_bounds
from medallion.operators.history import latest_value_exprs
from medallion.operators.phrases import mentioned_phrases
from medallion.operators.projection import optional_columns
from medallion.plans.breeds import HISTORY_ORDER, KEY, LIFE_SPAN_RANGE, LOAD_ID

# A trait that can be looked for in a text: letters, with spaces and hyphens only inside.
PLAIN_TRAIT = r"\A\p{L}(?:[\p{L} \-]*\p{L})?\z"


def traits_from_text(silver: DataFrame) -> DataFrame:
    """Known traits that a breed's description or history mentions but its trait list lacks.

    Needs id, breed_name, temperament_list, description and history.
    """
    known = silver.select(F.explode("temperament_list").alias("trait")).distinct().where(F.col("trait").rlike(PLAIN_TRAIT))
    return mentioned_phrases(silver, ["id", "breed_name"], ["description", "history"], known, "trait", except_for="temperament_list")


class Measurement(NamedTuple):
    """Where a measurement is read from, and how its other unit converts."""

    column: str
    other_column: str | None = None
    factor: float = 1.0


MEASUREMENTS = {
    "life_span": Measurement("life_span"),
    "weight_metric": Measurement("weight__metric", "weight__imperial", 0.45359237),  # kg per pound
    "height_metric": Measurement("height__metric", "height__imperial", 2.54),  # cm per inch
}


def bounds(field: str, text: Column | str, factor: float = 1.0) -> tuple[Column, Column]:
    """Smallest and largest value that a text gives for a measurement, as the current state reads it."""
    if field == "life_span":
        low, high = whole_number_bounds(text)
        return low.cast("double"), high.cast("double")
    return text_min_number(text) * factor, text_max_number(text) * factor


def usable(field: str, text: Column | str, factor: float = 1.0) -> Column:
    """Whether a text gives both bounds and they break no quality rule; never null."""
    low, high = bounds(field, text, factor)
    fits = low.between(*LIFE_SPAN_RANGE) & high.between(*LIFE_SPAN_RANGE) if field == "life_span" else (low > 0) & (high > 0)
    return F.coalesce(fits, F.lit(False))


def measurement_repair(history: DataFrame) -> DataFrame:
    """A usable text for every current measurement that has none.

    Looks through all rows of the breed, newest first: first for the same column,
    then for the imperial one, converted. One aggregation finds the current texts
    and the newest usable ones together.
    """
    columns = {c for m in MEASUREMENTS.values() for c in (m.column, m.other_column) if c}
    history = optional_columns(history, {c: "string" for c in ["name", *columns]})
    newest_usable = []
    for field, m in MEASUREMENTS.items():
        for source, column, factor in (("history", m.column, 1.0), ("imperial", m.other_column, m.factor)):
            if column:
                row = F.struct(*HISTORY_ORDER, F.col(column).alias("text"))
                newest_usable.append(F.max(F.when(usable(field, column, factor), row)).alias(f"_{field}_{source}"))
    merged = history.groupBy(KEY).agg(
        *latest_value_exprs(["name", *[m.column for m in MEASUREMENTS.values()]], HISTORY_ORDER), *newest_usable)

    def repair(field: str, m: Measurement) -> Column:
        def choice(source: str, factor: float) -> Column:
            found = F.col(f"_{field}_{source}")
            low, high = bounds(field, found["text"], factor)
            return F.when(found.isNotNull(), F.struct(
                F.lit(field).alias("field"), F.col(m.column).alias("current_text"), F.lit(source).alias("source"),
                found[LOAD_ID].alias("load_id"), found["text"].alias("repair_text"), low.alias("min_value"), high.alias("max_value")))
        best = F.coalesce(choice("history", 1.0), choice("imperial", m.factor)) if m.other_column else choice("history", 1.0)
        return F.when(~usable(field, m.column), best)

    repairs = F.array_compact(F.array(*[repair(field, m) for field, m in MEASUREMENTS.items()]))
    return merged.where(F.col("name").isNotNull()).select(KEY, F.explode(repairs).alias("_repair")).select(KEY, "_repair.*")
