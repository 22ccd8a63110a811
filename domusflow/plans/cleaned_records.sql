-- Every raw record with a listing id: raw values, the type key, the
-- cleaned value of each column and the rung of its fill chain (DuckDB SQL
-- over prep, the fill statistics and city_lookup).
SELECT
    d.listing_id, d.type, d.country AS raw_country, d.city AS raw_city,
    d.neighborhood AS raw_neighborhood, d.surface_m2 AS raw_surface, d.num_rooms AS raw_rooms,
    d.num_bathrooms AS raw_bathrooms, d.floor AS raw_floor, d.year_built AS raw_year_built,
    d.price AS raw_price, d.listing_date AS raw_listing_date, d.condition AS raw_condition,
    d.heating_type AS raw_heating, d.parking AS raw_parking, d.energy_rating AS raw_energy_rating,
    CASE WHEN d.type = 'apt' THEN 'apartment' ELSE d.type END AS property_type,
    coalesce(nullif(trim(d.country, ' '), ''), cl.country, 'Unknown') AS country,
    trim(d.city, ' ') AS city,
    coalesce(d.neighborhood_vote, nb.neighborhood_mode, 'unknown') AS neighborhood,
    coalesce(d.surface_ok, sm.avg_surface, g.avg_surface) AS surface_m2,
    coalesce(d.rooms_ok, round(rm.median_rooms), round(g.median_rooms)) AS num_rooms,
    coalesce(d.num_bathrooms, g.median_bathrooms) AS num_bathrooms,
    coalesce(d.floor, fm.median_floor, g.median_floor) AS floor,
    coalesce(d.year_built, g.median_year_built) AS year_built,
    coalesce(d.price_ok, g.avg_price) AS price,
    coalesce(d.date_parsed, DATE '2022-01-01') AS listing_date,
    coalesce(
        nullif(array_to_string(list_transform(string_split(lower(trim(d.condition, ' ')), ' '),
                                              lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' '), ''),
        CASE upper(trim(d.energy_rating, ' '))
            WHEN 'A' THEN 'New' WHEN 'B' THEN 'New' WHEN 'C' THEN 'Good' WHEN 'D' THEN 'Renovated'
            WHEN 'E' THEN 'Old' WHEN 'F' THEN 'Old' WHEN 'G' THEN 'Old' ELSE 'Good' END) AS condition,
    coalesce(d.heating_vote, hm.heating_mode, 'unknown') AS heating_type,
    coalesce(d.parking_vote, pm.parking_mode, 'NO') AS parking,
    coalesce(CASE WHEN upper(trim(d.energy_rating, ' ')) IN ('A','B','C','D','E','F','G')
                  THEN upper(trim(d.energy_rating, ' ')) END,
             em.energy_mode, eg.energy_mode) AS energy_rating,
    CASE WHEN nullif(trim(d.country, ' '), '') IS NOT NULL THEN 'own'
         WHEN cl.country IS NOT NULL THEN 'group' ELSE 'default' END AS country__source,
    CASE WHEN d.neighborhood_vote IS NOT NULL THEN 'own'
         WHEN nb.neighborhood_mode IS NOT NULL THEN 'group' ELSE 'default' END AS neighborhood__source,
    CASE WHEN d.surface_ok IS NOT NULL THEN 'own'
         WHEN sm.avg_surface IS NOT NULL THEN 'group' ELSE 'global' END AS surface_m2__source,
    CASE WHEN d.rooms_ok IS NOT NULL THEN 'own'
         WHEN rm.median_rooms IS NOT NULL THEN 'group' ELSE 'global' END AS num_rooms__source,
    CASE WHEN d.num_bathrooms IS NOT NULL THEN 'own' ELSE 'global' END AS num_bathrooms__source,
    CASE WHEN d.floor IS NOT NULL THEN 'own'
         WHEN fm.median_floor IS NOT NULL THEN 'group' ELSE 'global' END AS floor__source,
    CASE WHEN d.year_built IS NOT NULL THEN 'own' ELSE 'global' END AS year_built__source,
    CASE WHEN d.price_ok IS NOT NULL THEN 'own' ELSE 'global' END AS price__source,
    CASE WHEN d.date_parsed IS NOT NULL THEN 'own' ELSE 'default' END AS listing_date__source,
    CASE WHEN nullif(trim(d.condition, ' '), '') IS NOT NULL THEN 'own'
         WHEN upper(trim(d.energy_rating, ' ')) IN ('A','B','C','D','E','F','G') THEN 'group'
         ELSE 'default' END AS condition__source,
    CASE WHEN d.heating_vote IS NOT NULL THEN 'own'
         WHEN hm.heating_mode IS NOT NULL THEN 'group' ELSE 'default' END AS heating_type__source,
    CASE WHEN d.parking_vote IS NOT NULL THEN 'own'
         WHEN pm.parking_mode IS NOT NULL THEN 'group' ELSE 'default' END AS parking__source,
    CASE WHEN upper(trim(d.energy_rating, ' ')) IN ('A','B','C','D','E','F','G') THEN 'own'
         WHEN em.energy_mode IS NOT NULL THEN 'group' ELSE 'global' END AS energy_rating__source
FROM prep d
LEFT JOIN city_lookup cl ON cl.city = d.city_key
LEFT JOIN neighborhood_mode nb ON nb.city = d.city_key
LEFT JOIN heating_mode hm ON hm.type = d.type
LEFT JOIN surface_mean_by_type sm ON sm.type = d.type
LEFT JOIN rooms_median_by_type rm ON rm.type = d.type
LEFT JOIN floor_median_by_type fm ON fm.type = d.type
LEFT JOIN energy_mode em ON em.type = d.type AND em.year_range = d.year_range AND em.heating = d.heating_key
LEFT JOIN parking_mode pm ON pm.type = d.type AND pm.surface_range = d.surface_range
CROSS JOIN global_stats g
CROSS JOIN energy_global_mode eg
WHERE d.listing_id IS NOT NULL
