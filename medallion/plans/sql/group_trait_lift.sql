WITH tn AS (SELECT trait, count(*) AS trait_breeds FROM gold_breed_temperaments GROUP BY trait),
gn AS (SELECT breed_group, count(*) AS group_breeds FROM gold_breed_groups GROUP BY breed_group),
b AS (SELECT g.breed_group, t.trait, count(DISTINCT g.breed_id) AS both_breeds
      FROM gold_breed_groups g JOIN gold_breed_temperaments t ON t.breed_id = g.breed_id
      GROUP BY g.breed_group, t.trait)
SELECT b.breed_group, b.trait, b.both_breeds::BIGINT AS both_breeds, gn.group_breeds::BIGINT AS group_breeds,
       tn.trait_breeds::BIGINT AS trait_breeds,
       (b.both_breeds::DOUBLE / gn.group_breeds) / (tn.trait_breeds::DOUBLE / (SELECT count(*) FROM gold_breeds)) AS lift
FROM b JOIN gn USING (breed_group) JOIN tn USING (trait)
