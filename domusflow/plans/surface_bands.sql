-- Size band per distinct raw surface (DuckDB SQL over listing_raw).
SELECT surface_m2,
       CASE WHEN surface_m2 IS NULL OR isnan(surface_m2) THEN 'small'
            WHEN surface_m2 > 150 THEN 'large' WHEN surface_m2 > 100 THEN 'medium-large'
            WHEN surface_m2 > 50 THEN 'medium' ELSE 'small' END AS surface_range,
       count(*) AS n
FROM listing_raw GROUP BY surface_m2
