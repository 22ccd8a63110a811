-- Valid energy class per distinct raw value (DuckDB SQL over listing_raw).
SELECT energy_rating AS raw_value,
       CASE WHEN upper(trim(energy_rating, ' ')) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
            THEN upper(trim(energy_rating, ' ')) END AS energy_rating,
       count(*) AS n
FROM listing_raw GROUP BY energy_rating
