-- DuckDB statement of the breed layers, written independently of the Spark
-- code and used by the tests to check it. Each query file selects from these
-- common table expressions. The history is the view breed_history.
merged AS (
    SELECT
        id,
        arg_max(name, (_load_id, _row_id)) FILTER (WHERE name IS NOT NULL) AS name,
        arg_max(breed_group, (_load_id, _row_id)) FILTER (WHERE breed_group IS NOT NULL) AS breed_group,
        arg_max(species_id, (_load_id, _row_id)) FILTER (WHERE species_id IS NOT NULL) AS species_id,
        arg_max(origin, (_load_id, _row_id)) FILTER (WHERE origin IS NOT NULL) AS origin,
        arg_max(country_code, (_load_id, _row_id)) FILTER (WHERE country_code IS NOT NULL) AS country_code,
        arg_max(description, (_load_id, _row_id)) FILTER (WHERE description IS NOT NULL) AS description,
        arg_max(history, (_load_id, _row_id)) FILTER (WHERE history IS NOT NULL) AS history,
        arg_max(temperament, (_load_id, _row_id)) FILTER (WHERE temperament IS NOT NULL) AS temperament,
        arg_max(life_span, (_load_id, _row_id)) FILTER (WHERE life_span IS NOT NULL) AS life_span,
        arg_max(weight__imperial, (_load_id, _row_id)) FILTER (WHERE weight__imperial IS NOT NULL) AS weight__imperial,
        arg_max(weight__metric, (_load_id, _row_id)) FILTER (WHERE weight__metric IS NOT NULL) AS weight__metric,
        arg_max(height__imperial, (_load_id, _row_id)) FILTER (WHERE height__imperial IS NOT NULL) AS height__imperial,
        arg_max(height__metric, (_load_id, _row_id)) FILTER (WHERE height__metric IS NOT NULL) AS height__metric,
        arg_max(image__url, (_load_id, _row_id)) FILTER (WHERE image__url IS NOT NULL) AS image__url,
        arg_max(perfect_for, (_load_id, _row_id)) FILTER (WHERE perfect_for IS NOT NULL) AS perfect_for,
        max((_load_id, _row_id)) AS newest
    FROM breed_history_scope
    GROUP BY id
),
parsed AS (
    SELECT
        *,
        list_transform(
            string_split(regexp_replace(temperament, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), ', '),
            lambda t: regexp_replace(lower(t), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
        ) AS raw_tags,
        list_transform(regexp_extract_all(life_span, '[0-9]+(?:\.[0-9]+)?'), lambda x: TRY_CAST(x AS DOUBLE)) AS life_nums,
        list_transform(regexp_extract_all(weight__metric, '[0-9]+(?:\.[0-9]+)?'), lambda x: TRY_CAST(x AS DOUBLE)) AS weight_nums,
        list_transform(regexp_extract_all(height__metric, '[0-9]+(?:\.[0-9]+)?'), lambda x: TRY_CAST(x AS DOUBLE)) AS height_nums
    FROM merged
    WHERE name IS NOT NULL
),
bounded AS (
    SELECT
        *,
        coalesce(list_filter(raw_tags, lambda x, i: list_position(raw_tags, x) = i), []::VARCHAR[]) AS tags,
        TRY_CAST(round(list_min(life_nums)) AS BIGINT) AS life_min,
        TRY_CAST(round(list_max(life_nums)) AS BIGINT) AS life_max,
        list_min(weight_nums) AS weight_min,
        list_max(weight_nums) AS weight_max
    FROM parsed
),
silver_breeds AS (
    SELECT
        id,
        name AS breed_name,
        breed_group, species_id, origin, country_code, description, history, perfect_for, temperament,
        tags AS temperament_list,
        life_span,
        life_min AS life_span_min_years,
        life_max AS life_span_max_years,
        round((life_min::DOUBLE + life_max::DOUBLE) / 2 * 10) / 10 AS life_span_avg_years,
        weight__imperial AS weight_imperial,
        weight__metric AS weight_metric,
        weight_min AS weight_metric_min_kg,
        weight_max AS weight_metric_max_kg,
        round((weight_min + weight_max) / 2 * 10) / 10 AS weight_metric_avg_kg,
        height__imperial AS height_imperial,
        height__metric AS height_metric,
        list_min(height_nums) AS height_metric_min_cm,
        list_max(height_nums) AS height_metric_max_cm,
        image__url AS image_url,
        newest[1] AS load_id,
        newest[2] AS raw_row_id,
        len(list_intersect(tags, ['affectionate', 'friendly', 'gentle', 'playful', 'devoted', 'patient', 'docile', 'good-natured', 'sweet-tempered', 'calm'])) > 0 AS good_for_families,
        (len(list_intersect(tags, ['calm', 'docile', 'adaptable', 'gentle', 'easygoing'])) > 0
         AND len(list_intersect(tags, ['energetic', 'athletic', 'work-focused'])) = 0
         AND coalesce(weight_max <= 25, false)) AS good_for_apartments
    FROM bounded
),
name_min AS (
    SELECT breed_name, min(id) AS min_id FROM silver_breeds WHERE id IS NOT NULL GROUP BY breed_name
),
flagged AS (
    SELECT s.*,
        list_filter([
            CASE WHEN temperament_list IS NULL OR len(temperament_list) = 0 THEN 'empty temperament_list' END,
            CASE WHEN life_span_min_years NOT BETWEEN 1 AND 25 THEN 'life_span_min_years out of range' END,
            CASE WHEN life_span_max_years NOT BETWEEN 1 AND 25 THEN 'life_span_max_years out of range' END,
            CASE WHEN life_span_min_years > life_span_max_years THEN 'life_span_min_years > life_span_max_years' END,
            CASE WHEN weight_metric_min_kg <= 0 THEN 'weight_metric_min_kg <= 0' END,
            CASE WHEN weight_metric_max_kg <= 0 THEN 'weight_metric_max_kg <= 0' END,
            CASE WHEN weight_metric_min_kg > weight_metric_max_kg THEN 'weight_metric_min_kg > weight_metric_max_kg' END,
            CASE WHEN height_metric_min_cm <= 0 THEN 'height_metric_min_cm <= 0' END,
            CASE WHEN height_metric_max_cm <= 0 THEN 'height_metric_max_cm <= 0' END,
            CASE WHEN height_metric_min_cm > height_metric_max_cm THEN 'height_metric_min_cm > height_metric_max_cm' END,
            CASE WHEN s.id > n.min_id OR (s.id IS NULL AND n.min_id IS NOT NULL) THEN 'duplicate breed_name (kept one row, string-order tie-break on id)' END
        ], lambda r: r IS NOT NULL) AS exclusion_reasons
    FROM silver_breeds s LEFT JOIN name_min n USING (breed_name)
),
gold_breeds AS (
    SELECT id AS breed_id, breed_name, breed_group, species_id,
        life_span_min_years, life_span_max_years, life_span_avg_years,
        weight_metric_min_kg, weight_metric_max_kg, weight_metric_avg_kg,
        height_metric_min_cm, height_metric_max_cm,
        temperament_list, good_for_families, good_for_apartments, image_url
    FROM flagged WHERE len(exclusion_reasons) = 0
),
gold_breeds_excluded AS (
    SELECT id, breed_name, exclusion_reasons FROM flagged WHERE len(exclusion_reasons) > 0
),
gold_breed_temperaments AS (
    SELECT breed_id, breed_name, unnest(temperament_list) AS trait FROM gold_breeds
),
group_tokens AS (
    SELECT breed_id, breed_name,
        unnest(string_split(
            regexp_replace(regexp_replace(regexp_replace(breed_group,
                '\s*[&/]\s*', '|', 'g'),
                '(?i)(^|[^a-z0-9_])\s*and\s*($|[^a-z0-9_])', '\1|\2', 'g'),
                '(?i)(^|[^a-z0-9_])\s*and\s*($|[^a-z0-9_])', '\1|\2', 'g'),
            '|')) AS token
    FROM gold_breeds
    WHERE breed_group IS NOT NULL
),
gold_breed_groups AS (
    SELECT DISTINCT breed_id, breed_name,
        CASE t WHEN 'Mixed breed' THEN 'Mixed' WHEN 'Scent Hound' THEN 'Scenthound'
               WHEN 'Spitz-type' THEN 'Spitz' WHEN 'Primitive Types' THEN 'Primitive' ELSE t END AS breed_group
    FROM (SELECT breed_id, breed_name,
                 regexp_replace(token, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t
          FROM group_tokens)
),
gold_breed_attributes AS (
    SELECT b.breed_id, b.breed_name, g.breed_group, t.trait,
        CASE WHEN b.weight_metric_max_kg IS NULL THEN 'Unknown'
             WHEN b.weight_metric_max_kg <= 10 THEN 'Small (<=10kg)'
             WHEN b.weight_metric_max_kg <= 25 THEN 'Medium (10-25kg)'
             WHEN b.weight_metric_max_kg <= 45 THEN 'Large (25-45kg)'
             ELSE 'Giant (>45kg)' END AS weight_class,
        b.species_id, b.life_span_min_years, b.life_span_max_years, b.life_span_avg_years,
        b.weight_metric_min_kg, b.weight_metric_max_kg, b.weight_metric_avg_kg,
        b.height_metric_min_cm, b.height_metric_max_cm,
        b.good_for_families, b.good_for_apartments, b.image_url
    FROM gold_breeds b
    JOIN gold_breed_groups g ON g.breed_id = b.breed_id
    JOIN gold_breed_temperaments t ON t.breed_id = b.breed_id
),
gold_classed AS (
    SELECT *,
        CASE WHEN weight_metric_max_kg IS NULL THEN 'Unknown'
             WHEN weight_metric_max_kg <= 10 THEN 'Small (<=10kg)'
             WHEN weight_metric_max_kg <= 25 THEN 'Medium (10-25kg)'
             WHEN weight_metric_max_kg <= 45 THEN 'Large (25-45kg)'
             ELSE 'Giant (>45kg)' END AS weight_class
    FROM gold_breeds
),
gold_weight_class_summary AS (
    SELECT
        row_number() OVER (ORDER BY min(weight_metric_max_kg) ASC NULLS LAST)::BIGINT AS position,
        weight_class,
        count(*)::BIGINT AS num_breeds,
        round(100.0::DOUBLE * count(*) / sum(count(*)) OVER () * 10) / 10 AS pct_of_total,
        round(sum(round(weight_metric_avg_kg * 10))::DOUBLE / count(weight_metric_avg_kg)) / 10 AS avg_weight_kg,
        round(sum(round(life_span_avg_years * 10))::DOUBLE / count(life_span_avg_years)) / 10 AS avg_life_span_years
    FROM gold_classed
    GROUP BY weight_class
)
