-- Property age per silver listing (DuckDB SQL over silver).
SELECT listing_id, year_built, property_age FROM silver
