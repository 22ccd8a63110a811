-- One cleaned record per listing id (DuckDB SQL over silver).
SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms,
       num_bathrooms, floor, year_built, price, listing_date, condition, heating_type,
       parking, energy_rating FROM silver
