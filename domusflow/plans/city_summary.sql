-- Per-city count and means (DuckDB SQL over star).
SELECT city, count(*) AS listings, (CAST(CAST(sum(CAST(price AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(price)) AS avg_price, (CAST(CAST(sum(CAST(surface_m2 AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(surface_m2)) AS avg_surface,
       (CAST(CAST(sum(CAST(price_per_m2 AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(price_per_m2)) AS avg_price_per_m2
FROM star GROUP BY city
