-- Dimension keys per silver listing (DuckDB SQL over the fact).
SELECT listing_id, location_key, property_key, date_key FROM fact_listing
