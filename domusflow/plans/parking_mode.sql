-- Most frequent parking answer per type and size band (DuckDB SQL over prep).
SELECT type, surface_range, v AS parking_mode, votes FROM (
    SELECT type, surface_range, parking_vote AS v, count(*) AS votes,
           row_number() OVER (PARTITION BY type, surface_range ORDER BY count(*) DESC, parking_vote ASC) AS rn
    FROM prep WHERE parking_vote IS NOT NULL GROUP BY type, surface_range, parking_vote)
WHERE rn = 1
