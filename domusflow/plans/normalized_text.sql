-- Canonical spelling per column and distinct raw value (DuckDB SQL over listing_raw).
SELECT 'country' AS column_name, country AS raw_value, nullif(trim(country, ' '), '') AS clean_value,
       count(*) AS n FROM listing_raw GROUP BY country
UNION ALL SELECT 'city', city, trim(city, ' '), count(*) FROM listing_raw GROUP BY city
UNION ALL SELECT 'neighborhood', neighborhood, nullif(lower(trim(neighborhood, ' ')), ''), count(*)
FROM listing_raw GROUP BY neighborhood
UNION ALL SELECT 'condition', condition,
       nullif(array_to_string(list_transform(string_split(lower(trim(condition, ' ')), ' '),
                                             lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), ''),
       count(*) FROM listing_raw GROUP BY condition
UNION ALL SELECT 'heating_type', heating_type, nullif(lower(trim(heating_type, ' ')), ''), count(*)
FROM listing_raw GROUP BY heating_type
UNION ALL SELECT 'energy_rating', energy_rating, upper(trim(energy_rating, ' ')), count(*)
FROM listing_raw GROUP BY energy_rating
