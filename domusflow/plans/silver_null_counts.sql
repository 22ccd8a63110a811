-- NULLs per silver column (DuckDB SQL over silver).
UNPIVOT (SELECT
    count_if(listing_id IS NULL) AS listing_id, count_if(property_type IS NULL) AS property_type,
    count_if(country IS NULL) AS country, count_if(city IS NULL) AS city,
    count_if(neighborhood IS NULL) AS neighborhood, count_if(surface_m2 IS NULL) AS surface_m2,
    count_if(num_rooms IS NULL) AS num_rooms, count_if(num_bathrooms IS NULL) AS num_bathrooms,
    count_if(floor IS NULL) AS floor, count_if(year_built IS NULL) AS year_built,
    count_if(price IS NULL) AS price, count_if(listing_date IS NULL) AS listing_date,
    count_if(condition IS NULL) AS condition, count_if(heating_type IS NULL) AS heating_type,
    count_if(parking IS NULL) AS parking, count_if(energy_rating IS NULL) AS energy_rating,
    count_if(property_age IS NULL) AS property_age, count_if(price_per_m2 IS NULL) AS price_per_m2
  FROM silver) ON COLUMNS(*) INTO NAME column_name VALUE null_count
