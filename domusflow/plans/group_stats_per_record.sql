-- Per-city and per-type fill statistics on every raw row (DuckDB SQL).
SELECT p.listing_id, p.city_key AS city, p.type, nb.neighborhood_mode, hm.heating_mode,
       sm.avg_surface, rm.median_rooms, fm.median_floor
FROM prep p
LEFT JOIN neighborhood_mode nb ON nb.city = p.city_key
LEFT JOIN heating_mode hm ON hm.type = p.type
LEFT JOIN surface_mean_by_type sm ON sm.type = p.type
LEFT JOIN rooms_median_by_type rm ON rm.type = p.type
LEFT JOIN floor_median_by_type fm ON fm.type = p.type
