-- One-row profile of silver (DuckDB SQL over silver).
SELECT count(*) AS silver_rows, count(DISTINCT listing_id) AS distinct_ids,
       (SELECT sum(null_count) FROM (__SILVER_NULL_COUNTS__))::BIGINT AS null_values,
       count(*) - count(DISTINCT listing_id) AS duplicate_ids,
       min(price) AS min_price, max(surface_m2) AS max_surface
FROM silver
