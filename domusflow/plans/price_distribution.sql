-- Price histogram in 50,000-euro bins (DuckDB SQL over star).
SELECT CAST(floor(price / 50000) * 50000 AS DOUBLE) AS bin_start, count(*) AS listings
FROM star WHERE price IS NOT NULL GROUP BY 1
