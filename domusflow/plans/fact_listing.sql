-- Listing fact (DuckDB SQL over silver and the dimensions).
SELECT s.listing_id, d.date_key, l.location_key, p.property_key, s.surface_m2, s.num_rooms,
       s.num_bathrooms, s.floor, s.year_built, s.property_age, s.price, s.price_per_m2, s.listing_date
FROM silver s
LEFT JOIN dim_location l ON l.country = s.country AND l.city = s.city AND l.neighborhood = s.neighborhood
LEFT JOIN dim_property p ON p.property_type = s.property_type AND p.condition = s.condition
     AND p.heating_type = s.heating_type AND p.parking = s.parking AND p.energy_rating = s.energy_rating
LEFT JOIN dim_date d ON d.listing_date = s.listing_date
