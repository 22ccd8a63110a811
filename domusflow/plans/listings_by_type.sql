-- Listings and share per property_type (DuckDB SQL over star).
SELECT property_type, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share FROM star GROUP BY property_type
