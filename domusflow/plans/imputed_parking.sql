-- Parking after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, type, raw_surface, raw_parking, parking FROM records
