-- Silver listings: the first cleaned record per listing id (newest date,
-- highest price, then every column ascending, NULLs last), with property age
-- at 2026-07-01 and price per m² (DuckDB SQL over records).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY
        listing_date DESC NULLS LAST, price DESC NULLS LAST,
        property_type ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST,
        neighborhood ASC NULLS LAST, surface_m2 ASC NULLS LAST, num_rooms ASC NULLS LAST,
        num_bathrooms ASC NULLS LAST, floor ASC NULLS LAST, year_built ASC NULLS LAST,
        condition ASC NULLS LAST, heating_type ASC NULLS LAST, parking ASC NULLS LAST,
        energy_rating ASC NULLS LAST) AS rn
    FROM records
)
SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms,
       num_bathrooms, floor, year_built, price, listing_date, condition, heating_type,
       parking, energy_rating,
       2026 - year_built AS property_age,
       CASE WHEN price > 0 AND surface_m2 > 0
            THEN CAST(round(CAST(CAST(price / surface_m2 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) END AS price_per_m2
FROM ranked WHERE rn = 1
