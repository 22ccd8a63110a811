-- Ids whose copies disagree, the differing columns and load span (DuckDB SQL over listing_raw).
WITH versions AS (
    SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms,
           num_bathrooms, floor, year_built, price, listing_date, condition, heating_type,
           parking, energy_rating, count(*) AS c, min(load_timestamp) AS f, max(load_timestamp) AS l
    FROM listing_raw WHERE listing_id IS NOT NULL GROUP BY ALL)
SELECT listing_id, sum(c) AS copies, count(*) AS versions,
       list_filter([
         CASE WHEN count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) > 1 THEN 'city' END,
         CASE WHEN count(DISTINCT condition) + max(CASE WHEN condition IS NULL THEN 1 ELSE 0 END) > 1 THEN 'condition' END,
         CASE WHEN count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) > 1 THEN 'country' END,
         CASE WHEN count(DISTINCT energy_rating) + max(CASE WHEN energy_rating IS NULL THEN 1 ELSE 0 END) > 1 THEN 'energy_rating' END,
         CASE WHEN count(DISTINCT floor) + max(CASE WHEN floor IS NULL THEN 1 ELSE 0 END) > 1 THEN 'floor' END,
         CASE WHEN count(DISTINCT heating_type) + max(CASE WHEN heating_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'heating_type' END,
         CASE WHEN count(DISTINCT listing_date) + max(CASE WHEN listing_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'listing_date' END,
         CASE WHEN count(DISTINCT neighborhood) + max(CASE WHEN neighborhood IS NULL THEN 1 ELSE 0 END) > 1 THEN 'neighborhood' END,
         CASE WHEN count(DISTINCT num_bathrooms) + max(CASE WHEN num_bathrooms IS NULL THEN 1 ELSE 0 END) > 1 THEN 'num_bathrooms' END,
         CASE WHEN count(DISTINCT num_rooms) + max(CASE WHEN num_rooms IS NULL THEN 1 ELSE 0 END) > 1 THEN 'num_rooms' END,
         CASE WHEN count(DISTINCT parking) + max(CASE WHEN parking IS NULL THEN 1 ELSE 0 END) > 1 THEN 'parking' END,
         CASE WHEN count(DISTINCT price) + max(CASE WHEN price IS NULL THEN 1 ELSE 0 END) > 1 THEN 'price' END,
         CASE WHEN count(DISTINCT property_type) + max(CASE WHEN property_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'property_type' END,
         CASE WHEN count(DISTINCT surface_m2) + max(CASE WHEN surface_m2 IS NULL THEN 1 ELSE 0 END) > 1 THEN 'surface_m2' END,
         CASE WHEN count(DISTINCT year_built) + max(CASE WHEN year_built IS NULL THEN 1 ELSE 0 END) > 1 THEN 'year_built' END
       ], lambda x: x IS NOT NULL) AS differing_columns,
       min(f) AS first_load, max(l) AS last_load
FROM versions GROUP BY listing_id HAVING count(*) > 1
