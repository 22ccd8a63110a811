-- Listing date per distinct raw text, with the 2022-01-01 fallback (DuckDB SQL over prep).
SELECT listing_date AS raw_value, any_value(coalesce(date_parsed, DATE '2022-01-01')) AS listing_date,
       count(*) AS n
FROM prep GROUP BY listing_date
