-- Normalised parking answer per distinct raw value (DuckDB SQL over listing_raw).
SELECT parking AS raw_value,
       CASE WHEN lower(trim(parking, ' ')) IN ('yes', '1') THEN 'YES'
            WHEN lower(trim(parking, ' ')) IN ('no', '0') THEN 'NO' END AS parking,
       count(*) AS n
FROM listing_raw GROUP BY parking
