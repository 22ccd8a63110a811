-- Three most expensive cities per country by median price per m² (DuckDB SQL over star).
SELECT country, CAST(rank AS INTEGER) AS rank, city, listings, median_price_per_m2 FROM (
    SELECT country, city, listings, median_price_per_m2,
           row_number() OVER (PARTITION BY country ORDER BY median_price_per_m2 DESC, city ASC) AS rank
    FROM (SELECT country, city, count(*) AS listings, median(price_per_m2) AS median_price_per_m2
          FROM star WHERE country IS NOT NULL AND city IS NOT NULL AND price_per_m2 IS NOT NULL
          GROUP BY country, city)
    WHERE listings >= 10)
WHERE rank <= 3
