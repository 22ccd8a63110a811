-- Construction era per distinct raw year (DuckDB SQL over listing_raw).
SELECT year_built,
       CASE WHEN year_built IS NULL OR isnan(year_built) THEN 'before-1990'
            WHEN year_built >= 2020 THEN '2020+' WHEN year_built >= 2010 THEN '2010-2019'
            WHEN year_built >= 2000 THEN '2000-2009' WHEN year_built >= 1990 THEN '1990-1999'
            ELSE 'before-1990' END AS year_range,
       count(*) AS n
FROM listing_raw GROUP BY year_built
