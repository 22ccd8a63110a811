-- Date dimension (DuckDB SQL over silver).
SELECT row_number() OVER (ORDER BY listing_date) AS date_key, listing_date,
       CAST(year(listing_date) AS INTEGER) AS year, CAST(month(listing_date) AS INTEGER) AS month,
       CAST(day(listing_date) AS INTEGER) AS day, CAST(quarter(listing_date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT listing_date FROM silver WHERE listing_date IS NOT NULL)
