-- When each step of each refresh attempt began and ended, and how.
SELECT run_id, attempt, step,
       min(logged_at) FILTER (event = 'started') AS started_at,
       max(logged_at) FILTER (event IN ('finished', 'failed')) AS ended_at,
       CASE WHEN bool_or(event = 'failed') THEN 'failed'
            WHEN bool_or(event = 'finished') THEN 'finished' ELSE 'incomplete' END AS status,
       (epoch_us(max(logged_at) FILTER (event IN ('finished', 'failed')))
        - epoch_us(min(logged_at) FILTER (event = 'started'))) / 1e6 AS seconds
FROM refresh_log GROUP BY run_id, attempt, step
