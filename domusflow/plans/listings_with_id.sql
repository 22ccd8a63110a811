-- Bronze rows that carry a listing id (DuckDB SQL over listing_raw).
SELECT * FROM listing_raw WHERE listing_id IS NOT NULL
