-- Canonical property type per distinct raw value (DuckDB SQL over listing_raw).
SELECT property_type AS raw_value,
       CASE WHEN lower(trim(property_type, ' ')) = 'apt' THEN 'apartment'
            ELSE lower(trim(property_type, ' ')) END AS property_type,
       count(*) AS n
FROM listing_raw GROUP BY property_type
