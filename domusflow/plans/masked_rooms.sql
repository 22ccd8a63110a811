-- Plausible room count per distinct (type, raw rooms) (DuckDB SQL over prep).
SELECT type, num_rooms AS raw_rooms, any_value(rooms_ok) AS num_rooms, count(*) AS n
FROM prep GROUP BY type, num_rooms
