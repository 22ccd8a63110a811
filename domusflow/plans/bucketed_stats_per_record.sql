-- Rating and parking modes on every raw row by type and computed buckets (DuckDB SQL).
SELECT p.listing_id, p.type, p.year_range, p.heating_key AS heating, p.surface_range,
       em.energy_mode, pm.parking_mode
FROM prep p
LEFT JOIN energy_mode em ON em.type = p.type AND em.year_range = p.year_range AND em.heating = p.heating_key
LEFT JOIN parking_mode pm ON pm.type = p.type AND pm.surface_range = p.surface_range
