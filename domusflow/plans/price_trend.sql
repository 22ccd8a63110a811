-- Monthly listings and mean price (DuckDB SQL over star).
SELECT year, month, count(*) AS listings, (CAST(CAST(sum(CAST(price AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(price)) AS avg_price
FROM star WHERE date_key IS NOT NULL GROUP BY year, month
