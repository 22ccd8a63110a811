-- Parsed price at least 1000 per distinct raw value (DuckDB SQL over listing_raw).
SELECT raw_value, CASE WHEN price >= 1000 THEN price END AS price, n FROM (
    SELECT price AS raw_value,
           CASE WHEN regexp_full_match(trim(replace(price, ' EUR', ''), ' '),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(trim(replace(price, ' EUR', ''), ' ') AS DOUBLE))
                THEN try_cast(trim(replace(price, ' EUR', ''), ' ') AS DOUBLE) END AS price,
           count(*) AS n
    FROM listing_raw GROUP BY price)
