-- Rounded mean plausible surface per type (DuckDB SQL over prep).
SELECT type, round((CAST(CAST(sum(CAST(surface_ok AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(surface_ok))) AS avg_surface, count(*) AS donors
FROM prep WHERE surface_ok IS NOT NULL GROUP BY type
