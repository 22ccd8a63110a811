-- Most frequent heating per type (DuckDB SQL over prep).
SELECT type, v AS heating_mode, votes FROM (
    SELECT type, heating_vote AS v, count(*) AS votes,
           row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, heating_vote ASC) AS rn
    FROM prep WHERE heating_vote IS NOT NULL GROUP BY type, heating_vote)
WHERE rn = 1
