-- Ids in more than one bronze row, with copies and distinct versions (DuckDB SQL).
SELECT listing_id, sum(c) AS copies, count(*) AS distinct_versions FROM (
    SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms,
           num_bathrooms, floor, year_built, price, listing_date, condition, heating_type,
           parking, energy_rating, count(*) AS c
    FROM listing_raw WHERE listing_id IS NOT NULL
    GROUP BY ALL)
GROUP BY listing_id HAVING sum(c) > 1
