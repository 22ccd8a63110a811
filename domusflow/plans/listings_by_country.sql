-- Listings and share per country (DuckDB SQL over star).
SELECT country, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share FROM star GROUP BY country
