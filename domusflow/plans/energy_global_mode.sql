-- Most frequent rating overall; NULL and 0 without donors (DuckDB SQL over prep).
SELECT max(v) AS energy_mode, coalesce(max(votes), 0) AS votes FROM (
    SELECT rating_vote AS v, count(*) AS votes FROM prep WHERE rating_vote IS NOT NULL
    GROUP BY rating_vote ORDER BY count(*) DESC, rating_vote ASC LIMIT 1)
