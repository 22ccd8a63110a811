-- Condition after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, raw_condition, raw_energy_rating, condition FROM records
