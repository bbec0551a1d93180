"""All layers of the breed pipeline over one raw history, built lazily.

Each property is a DataFrame plan; nothing runs until an action. Layers that
feed several outputs (silver, the flagged frame, gold) are built once per
``BreedLayers`` object, so shared subplans are identical and Spark reuses
their shuffles within one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from medallion.plans import breeds
from medallion.operators.projection import optional_columns


class BreedLayers:
    def __init__(self, history: DataFrame):
        self.history = history

    @cached_property
    def bronze(self) -> DataFrame:
        return optional_columns(self.history, breeds.OPTIONAL_RAW_COLUMNS)

    @cached_property
    def silver(self) -> DataFrame:
        return breeds.silver_breeds(self.history)

    @cached_property
    def flagged(self) -> DataFrame:
        return breeds.flag_quality(self.silver)

    @cached_property
    def gold(self) -> DataFrame:
        return breeds.gold_breeds(self.flagged)

    @cached_property
    def excluded(self) -> DataFrame:
        return breeds.gold_breeds_excluded(self.flagged)

    @cached_property
    def temperaments(self) -> DataFrame:
        return breeds.gold_breed_temperaments(self.gold)

    @cached_property
    def groups(self) -> DataFrame:
        return breeds.gold_breed_groups(self.gold)

    @cached_property
    def attributes(self) -> DataFrame:
        return breeds.gold_breed_attributes(self.gold)

    @cached_property
    def weight_class_summary(self) -> DataFrame:
        return breeds.gold_weight_class_summary(self.gold)


class MaterializedLayers(BreedLayers):
    """Layers whose current state is read from a written table.

    The written rows (one per breed, without the long texts) are far smaller than
    the history, and the name rule, which compares them with each other, does
    not scan and shuffle the history again.
    """

    def __init__(self, history: DataFrame, silver: DataFrame, flagged: DataFrame | None = None):
        super().__init__(history)
        self.__dict__["silver"] = silver
        if flagged is not None:
            self.__dict__["flagged"] = flagged

    @classmethod
    def write(cls, layers: BreedLayers, folder: str, flags: bool = True) -> "MaterializedLayers":
        """Write the current state and, for jobs that read it often, its flags as well."""
        spark = layers.history.sparkSession
        layers.silver.drop(*breeds.LONG_TEXTS).write.mode("errorifexists").parquet(f"{folder}/silver")
        written = cls(layers.history, spark.read.parquet(f"{folder}/silver"))
        if not flags:
            return written
        written.flagged.write.mode("errorifexists").parquet(f"{folder}/flagged")
        flagged = spark.read.parquet(f"{folder}/flagged")
        return cls(layers.history, flagged.drop("exclusion_reasons"), flagged)
