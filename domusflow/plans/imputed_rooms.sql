-- Room count after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, type, raw_rooms, num_rooms FROM records
