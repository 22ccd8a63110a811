-- Plausible surface per distinct (type, raw surface) (DuckDB SQL over prep).
SELECT type, surface_m2 AS raw_surface, any_value(surface_ok) AS surface_m2, count(*) AS n
FROM prep GROUP BY type, surface_m2
