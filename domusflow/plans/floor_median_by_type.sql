-- Exact median floor per type (DuckDB SQL over prep).
SELECT type, median(floor) AS median_floor, count(*) AS donors
FROM prep WHERE floor IS NOT NULL GROUP BY type
