SELECT reason, count(*)::BIGINT AS num_breeds, count(*) FILTER (WHERE n = 1)::BIGINT AS only_reason_breeds
FROM (SELECT unnest(exclusion_reasons) AS reason, len(exclusion_reasons) AS n FROM gold_breeds_excluded)
GROUP BY reason
