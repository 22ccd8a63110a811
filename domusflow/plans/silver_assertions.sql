-- The 23 silver assertions with their failures (DuckDB SQL over silver).
SELECT 'not_null' AS "check", column_name, CAST(null_count AS BIGINT) AS failures, null_count = 0 AS passed
FROM (__SILVER_NULL_COUNTS__)
UNION ALL
SELECT 'unique', 'listing_id', count(*), count(*) = 0 FROM (
    SELECT listing_id FROM silver WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1)
UNION ALL
SELECT 'accepted_values', c, count_if(v IS NOT NULL AND NOT ok), count_if(v IS NOT NULL AND NOT ok) = 0 FROM (
    SELECT 'property_type' AS c, property_type AS v,
           property_type IN ('apartment', 'house', 'villa', 'studio', 'duplex', 'penthouse') AS ok FROM silver
    UNION ALL SELECT 'condition', condition, condition IN ('New', 'Good', 'Renovated', 'Old') FROM silver
    UNION ALL SELECT 'parking', parking, parking IN ('YES', 'NO', 'UNKNOWN') FROM silver
    UNION ALL SELECT 'energy_rating', energy_rating, energy_rating IN ('A','B','C','D','E','F','G') FROM silver)
GROUP BY c
