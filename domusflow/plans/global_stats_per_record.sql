-- Table-wide fallbacks on every raw row (DuckDB SQL).
SELECT p.listing_id, g.avg_price, g.avg_surface, g.median_rooms, g.median_bathrooms,
       g.median_year_built, g.median_floor, eg.energy_mode AS global_energy_mode
FROM prep p CROSS JOIN global_stats g CROSS JOIN energy_global_mode eg
