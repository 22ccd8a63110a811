-- Surface histogram in 25 m² bins (DuckDB SQL over star).
SELECT CAST(floor(surface_m2 / 25) * 25 AS DOUBLE) AS bin_start, count(*) AS listings
FROM star WHERE surface_m2 IS NOT NULL GROUP BY 1
