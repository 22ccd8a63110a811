-- Price after the fill chain, per record (DuckDB SQL over records).
SELECT listing_id, raw_price, price FROM records
