-- Floor after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, type, raw_floor, floor FROM records
