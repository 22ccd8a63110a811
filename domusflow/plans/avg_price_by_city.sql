-- Mean price per city (DuckDB SQL over star).
SELECT city, count(*) AS listings, (CAST(CAST(sum(CAST(price AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(price)) AS avg_price FROM star GROUP BY city
