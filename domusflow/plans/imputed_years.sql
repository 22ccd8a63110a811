-- Construction year after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, raw_year_built, year_built FROM records
