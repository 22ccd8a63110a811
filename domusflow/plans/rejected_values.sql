-- Raw values cleaning rejected or found missing, per column and reason (DuckDB SQL over prep).
SELECT column_name, reason, count(*) AS rows FROM (
    SELECT 'price' AS column_name,
           CASE WHEN price IS NULL OR trim(price, ' ') = '' THEN 'missing'
                WHEN price_parsed IS NULL THEN 'unparseable'
                WHEN price_parsed < 1000 THEN 'below_minimum' END AS reason FROM prep
    UNION ALL SELECT 'listing_date',
           CASE WHEN listing_date IS NULL OR trim(listing_date, ' ') = '' THEN 'missing'
                WHEN date_parsed IS NULL THEN 'unparseable' END FROM prep
    UNION ALL SELECT 'surface_m2',
           CASE WHEN surface_m2 IS NULL THEN 'missing' WHEN surface_m2 = 9999 THEN 'sentinel'
                WHEN surface_ok IS NULL THEN 'out_of_bounds' END FROM prep
    UNION ALL SELECT 'num_rooms',
           CASE WHEN num_rooms IS NULL THEN 'missing' WHEN rooms_ok IS NULL THEN 'above_cap' END FROM prep
    UNION ALL SELECT 'parking',
           CASE WHEN parking IS NULL OR trim(parking, ' ') = '' THEN 'missing'
                WHEN parking_vote IS NULL THEN 'unrecognized' END FROM prep
    UNION ALL SELECT 'energy_rating',
           CASE WHEN energy_rating IS NULL OR trim(energy_rating, ' ') = '' THEN 'missing'
                WHEN upper(trim(energy_rating, ' ')) = 'UNKNOWN' THEN 'unknown'
                WHEN upper(trim(energy_rating, ' ')) NOT IN ('A','B','C','D','E','F','G') THEN 'invalid' END
           FROM prep
    UNION ALL SELECT 'listing_id', CASE WHEN listing_id IS NULL THEN 'missing' END FROM prep)
WHERE reason IS NOT NULL GROUP BY column_name, reason
