-- Country after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, raw_country, raw_city, country FROM records
