-- Location dimension (DuckDB SQL over silver).
SELECT row_number() OVER (ORDER BY country ASC NULLS LAST, city ASC NULLS LAST,
                          neighborhood ASC NULLS LAST) AS location_key, country, city, neighborhood
FROM (SELECT DISTINCT country, city, neighborhood FROM silver)
