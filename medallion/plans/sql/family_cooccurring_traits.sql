SELECT row_number() OVER (ORDER BY count(*) DESC, trait ASC)::BIGINT AS position, trait, count(*)::BIGINT AS num_breeds
FROM (SELECT unnest(temperament_list) AS trait FROM gold_breeds WHERE good_for_families)
WHERE trait NOT IN ('affectionate', 'friendly', 'gentle', 'playful', 'devoted', 'patient', 'docile', 'good-natured', 'sweet-tempered', 'calm')
GROUP BY trait
