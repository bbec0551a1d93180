"""SQL text of the layers published as catalog views.

A catalog view must be SQL over catalog relations, so the current-state
layer is also stated here in Spark SQL, generated from the same constants
as the DataFrame plan in :mod:`medallion.plans.breeds`; the tests check that
both give the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from medallion.plans import breeds


def _list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _numbers(col: str) -> str:
    return f"transform(regexp_extract_all({col}, '[0-9]+(?:\\\\.[0-9]+)?', 0), x -> try_cast(x AS DOUBLE))"


_TRIM = "regexp_replace({}, '(?U)^\\\\s+|\\\\s+$', '')"


def current_state_sql(bronze: str, bronze_columns: Sequence[str]) -> str:
    """Spark SQL of the current-state layer over the relation ``bronze``."""
    order = "named_struct('l', _load_id, 'r', _row_id)"
    merged = []
    for field in breeds.MERGED_FIELDS:
        if field in bronze_columns:
            merged.append(f"max_by({field}, CASE WHEN {field} IS NOT NULL THEN {order} END) AS {field}")
        else:
            merged.append(f"CAST(NULL AS STRING) AS {field}")
    tags = ("coalesce(array_distinct(transform(split(" + _TRIM.format("temperament") + ", ', '), "
            "t -> " + _TRIM.format("lower(t)") + ")), CAST(array() AS ARRAY<STRING>))")
    lo, hi = breeds.LIFE_SPAN_RANGE
    return f"""
WITH merged AS (
    SELECT id, {', '.join(merged)}, max({order}) AS newest
    FROM {bronze} GROUP BY id
), staged AS (
    SELECT *, {tags} AS tags,
           {_numbers('life_span')} AS life, {_numbers('weight__metric')} AS weight,
           {_numbers('height__metric')} AS height
    FROM merged WHERE name IS NOT NULL
), bounded AS (
    SELECT *, try_cast(round(array_min(life)) AS BIGINT) AS life_min, try_cast(round(array_max(life)) AS BIGINT) AS life_max,
           array_min(weight) AS weight_min, array_max(weight) AS weight_max
    FROM staged
)
SELECT id, name AS breed_name, breed_group, species_id, origin, country_code, description, history, perfect_for,
       temperament, tags AS temperament_list, life_span,
       life_min AS life_span_min_years, life_max AS life_span_max_years,
       round((CAST(life_min AS DOUBLE) + CAST(life_max AS DOUBLE)) / 2 * 10) / 10 AS life_span_avg_years,
       weight__imperial AS weight_imperial, weight__metric AS weight_metric,
       weight_min AS weight_metric_min_kg, weight_max AS weight_metric_max_kg,
       round((weight_min + weight_max) / 2 * 10) / 10 AS weight_metric_avg_kg,
       height__imperial AS height_imperial, height__metric AS height_metric,
       array_min(height) AS height_metric_min_cm, array_max(height) AS height_metric_max_cm,
       image__url AS image_url, newest.l AS load_id, newest.r AS raw_row_id,
       coalesce(arrays_overlap(tags, array({_list(breeds.FAMILY_TRAITS)})), false) AS good_for_families,
       coalesce(arrays_overlap(tags, array({_list(breeds.APARTMENT_TRAITS)})), false)
         AND NOT coalesce(arrays_overlap(tags, array({_list(breeds.APARTMENT_BANNED_TRAITS)})), false)
         AND coalesce(weight_max <= {breeds.APARTMENT_MAX_WEIGHT_KG}, false) AS good_for_apartments
FROM bounded
"""
