-- Share of listings with parking overall and per country (DuckDB SQL over star).
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS country, count(*) AS listings,
       count_if(parking = 'YES') AS with_parking, count_if(parking = 'YES') / count(*) AS parking_share
FROM star
UNION ALL
SELECT 'country', country, count(*), count_if(parking = 'YES'), count_if(parking = 'YES') / count(*)
FROM star GROUP BY country
