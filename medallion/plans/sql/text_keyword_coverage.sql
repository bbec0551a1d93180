SELECT k.keyword,
       count(*) FILTER (WHERE contains(lower(coalesce(s.description, '')), lower(k.keyword))
                           OR contains(lower(coalesce(s.history, '')), lower(k.keyword)))::BIGINT AS num_breeds,
       count(*)::BIGINT AS total_breeds
FROM (VALUES ('family'), ('apartment')) k(keyword) CROSS JOIN silver_breeds s
GROUP BY k.keyword
