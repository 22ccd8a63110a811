-- NULL and orphan keys of the fact per dimension (DuckDB SQL over the star).
SELECT key_column, null_keys, orphan_keys, null_keys = 0 AND orphan_keys = 0 AS passed FROM (
SELECT 'location_key' AS key_column, count_if(f.location_key IS NULL) AS null_keys,
       count_if(f.location_key IS NOT NULL AND d.location_key IS NULL) AS orphan_keys
FROM fact_listing f LEFT JOIN (SELECT DISTINCT location_key FROM dim_location) d USING (location_key)
UNION ALL
SELECT 'property_key', count_if(f.property_key IS NULL),
       count_if(f.property_key IS NOT NULL AND d.property_key IS NULL)
FROM fact_listing f LEFT JOIN (SELECT DISTINCT property_key FROM dim_property) d USING (property_key)
UNION ALL
SELECT 'date_key', count_if(f.date_key IS NULL), count_if(f.date_key IS NOT NULL AND d.date_key IS NULL)
FROM fact_listing f LEFT JOIN (SELECT DISTINCT date_key FROM dim_date) d USING (date_key))
