-- Bathrooms after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, raw_bathrooms, num_bathrooms FROM records
