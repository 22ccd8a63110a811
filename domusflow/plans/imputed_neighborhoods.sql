-- Neighborhood after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, raw_neighborhood, raw_city, neighborhood FROM records
