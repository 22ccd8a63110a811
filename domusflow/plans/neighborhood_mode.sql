-- Most frequent neighborhood per trimmed city (DuckDB SQL over prep).
SELECT city, v AS neighborhood_mode, votes FROM (
    SELECT city_key AS city, neighborhood_vote AS v, count(*) AS votes,
           row_number() OVER (PARTITION BY city_key ORDER BY count(*) DESC, neighborhood_vote ASC) AS rn
    FROM prep WHERE neighborhood_vote IS NOT NULL GROUP BY city_key, neighborhood_vote)
WHERE rn = 1
