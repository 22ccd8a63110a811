-- Most common (unaliased) property type per trimmed city (DuckDB SQL over prep).
SELECT city, v AS property_type, votes FROM (
    SELECT city_key AS city, type AS v, count(*) AS votes,
           row_number() OVER (PARTITION BY city_key ORDER BY count(*) DESC, type ASC) AS rn
    FROM prep WHERE type IS NOT NULL GROUP BY city_key, type)
WHERE rn = 1
