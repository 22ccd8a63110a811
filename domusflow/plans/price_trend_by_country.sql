-- Monthly mean price per country and change from the previous month (DuckDB SQL over star).
WITH m AS (
    SELECT country, year, month, count(*) AS listings, (CAST(CAST(sum(CAST(price AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(price)) AS avg_price
    FROM star WHERE country IS NOT NULL AND date_key IS NOT NULL GROUP BY country, year, month)
SELECT m.country, m.year, m.month, m.listings, m.avg_price, p.avg_price AS prev_avg_price,
       m.avg_price / p.avg_price - 1 AS change
FROM m LEFT JOIN m p ON p.country = m.country AND p.year * 12 + p.month = m.year * 12 + m.month - 1
