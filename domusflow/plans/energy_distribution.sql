-- Listings and share per energy_rating (DuckDB SQL over star).
SELECT energy_rating, count(*) AS listings, count(*) / sum(count(*)) OVER () AS share FROM star GROUP BY energy_rating
