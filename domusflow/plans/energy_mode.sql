-- Most frequent rating per type, era and heating (DuckDB SQL over prep).
SELECT type, year_range, heating, v AS energy_mode, votes FROM (
    SELECT type, year_range, heating_key AS heating, rating_vote AS v, count(*) AS votes,
           row_number() OVER (PARTITION BY type, year_range, heating_key
                              ORDER BY count(*) DESC, rating_vote ASC) AS rn
    FROM prep WHERE rating_vote IS NOT NULL GROUP BY type, year_range, heating_key, rating_vote)
WHERE rn = 1
