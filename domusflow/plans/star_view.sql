-- Fact joined to its dimensions (DuckDB SQL over the star).
SELECT f.*, l.country, l.city, l.neighborhood, p.property_type, p.condition, p.heating_type,
       p.parking, p.energy_rating, d.year, d.month, d.quarter
FROM fact_listing f
LEFT JOIN dim_location l ON l.location_key = f.location_key
LEFT JOIN dim_property p ON p.property_key = f.property_key
LEFT JOIN dim_date d ON d.date_key = f.date_key
