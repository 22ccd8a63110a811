-- Grain checks of the star (DuckDB SQL over silver and the star).
SELECT "check", failures, failures = 0 AS passed FROM (
    SELECT 'dim_location_key_unique' AS "check", (SELECT count(*) FROM (SELECT location_key FROM dim_location GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'dim_property_key_unique', (SELECT count(*) FROM (SELECT property_key FROM dim_property GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date_key_unique', (SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'dim_location_natural_unique', (SELECT count(*) FROM (SELECT country, city, neighborhood FROM dim_location GROUP BY ALL HAVING count(*) > 1))
    UNION ALL SELECT 'dim_property_natural_unique', (SELECT count(*) FROM (SELECT property_type, condition, heating_type, parking, energy_rating FROM dim_property GROUP BY ALL HAVING count(*) > 1))
    UNION ALL SELECT 'dim_date_natural_unique', (SELECT count(*) FROM (SELECT listing_date FROM dim_date GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fact_listing_unique', (SELECT count(*) FROM (SELECT listing_id FROM fact_listing WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'fact_matches_silver', abs((SELECT count(*) FROM fact_listing) - (SELECT count(*) FROM silver)))
