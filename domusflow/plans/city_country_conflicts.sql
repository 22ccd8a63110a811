-- Supplied countries that disagree with the city lookup (DuckDB SQL over listing_raw and city_lookup).
SELECT trim(r.city, ' ') AS city, nullif(trim(r.country, ' '), '') AS supplied_country,
       l.country AS lookup_country, count(*) AS rows, count(DISTINCT r.listing_id) AS listings
FROM listing_raw r JOIN city_lookup l ON l.city = trim(r.city, ' ')
WHERE nullif(trim(r.country, ' '), '') IS NOT NULL AND nullif(trim(r.country, ' '), '') <> l.country
GROUP BY 1, 2, 3
