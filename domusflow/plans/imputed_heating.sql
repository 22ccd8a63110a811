-- Heating after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, type, raw_heating, heating_type FROM records
