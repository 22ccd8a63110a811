-- Exact median plausible room count per type (DuckDB SQL over prep).
SELECT type, median(rooms_ok) AS median_rooms, count(*) AS donors
FROM prep WHERE rooms_ok IS NOT NULL GROUP BY type
