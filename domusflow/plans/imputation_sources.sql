-- Which rung of each fill chain gave the surviving value (DuckDB SQL over records).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY
        listing_date DESC NULLS LAST, price DESC NULLS LAST,
        property_type ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST,
        neighborhood ASC NULLS LAST, surface_m2 ASC NULLS LAST, num_rooms ASC NULLS LAST,
        num_bathrooms ASC NULLS LAST, floor ASC NULLS LAST, year_built ASC NULLS LAST,
        condition ASC NULLS LAST, heating_type ASC NULLS LAST, parking ASC NULLS LAST,
        energy_rating ASC NULLS LAST, country__source, neighborhood__source, surface_m2__source,
        num_rooms__source, num_bathrooms__source, floor__source, year_built__source, price__source,
        listing_date__source, condition__source, heating_type__source, parking__source,
        energy_rating__source) AS rn
    FROM records
), survivors AS (
    SELECT country__source AS country, neighborhood__source AS neighborhood,
           surface_m2__source AS surface_m2, num_rooms__source AS num_rooms,
           num_bathrooms__source AS num_bathrooms, floor__source AS floor,
           year_built__source AS year_built, price__source AS price,
           listing_date__source AS listing_date, condition__source AS condition,
           heating_type__source AS heating_type, parking__source AS parking,
           energy_rating__source AS energy_rating
    FROM ranked WHERE rn = 1
)
SELECT column_name, source, count(*) AS rows
FROM (UNPIVOT survivors ON COLUMNS(*) INTO NAME column_name VALUE source)
GROUP BY column_name, source
