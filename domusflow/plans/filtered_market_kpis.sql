-- Headline figures per saved selection (DuckDB SQL over star and dashboard_filters).
SELECT f.filter_id, count(k.listing_id) AS listings, (CAST(CAST(sum(CAST(s.price AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(s.price)) AS avg_price,
       (CAST(CAST(sum(CAST(s.surface_m2 AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(s.surface_m2)) AS avg_surface
FROM dashboard_filters f
LEFT JOIN (__FILTER_LISTINGS__) k ON k.filter_id = f.filter_id
LEFT JOIN star s ON s.listing_id = k.listing_id
GROUP BY f.filter_id
