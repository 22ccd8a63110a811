-- Energy rating after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, type, raw_year_built, raw_heating, raw_energy_rating, energy_rating FROM records
