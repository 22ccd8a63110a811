-- Dense keys for the distinct trimmed raw cities (DuckDB SQL over listing_raw).
SELECT row_number() OVER (ORDER BY city) AS city_key, city FROM (
    SELECT DISTINCT trim(city, ' ') AS city FROM listing_raw WHERE city IS NOT NULL)
