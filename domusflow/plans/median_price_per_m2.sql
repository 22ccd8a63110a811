-- Exact median price per m² overall and per country (DuckDB SQL over star).
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS country, count(price_per_m2) AS listings,
       median(price_per_m2) AS median_price_per_m2 FROM star
UNION ALL
SELECT 'country', country, count(price_per_m2), median(price_per_m2) FROM star GROUP BY country
