-- Table-wide fallback statistics (DuckDB SQL over prep).
SELECT (CAST(CAST(sum(CAST(price_ok AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(price_ok)) AS avg_price,
       round((CAST(CAST(sum(CAST(CASE WHEN surface_m2 IS NOT NULL AND NOT isnan(surface_m2)
                       AND surface_m2 <> 9999 AND surface_m2 >= 10 THEN surface_m2 END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(CASE WHEN surface_m2 IS NOT NULL AND NOT isnan(surface_m2)
                       AND surface_m2 <> 9999 AND surface_m2 >= 10 THEN surface_m2 END))) AS avg_surface,
       median(num_rooms) AS median_rooms, median(num_bathrooms) AS median_bathrooms,
       median(year_built) AS median_year_built, median(floor) AS median_floor
FROM prep
