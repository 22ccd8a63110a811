-- Price per square metre per silver listing (DuckDB SQL over silver).
SELECT listing_id, price, surface_m2, price_per_m2 FROM silver
