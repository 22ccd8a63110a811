-- Per load day: volume, missing and distinct ids, late and unparsed dates (DuckDB SQL over prep).
SELECT CAST(load_timestamp AS DATE) AS load_date, count(*) AS rows,
       count_if(listing_id IS NULL) AS null_ids, count(DISTINCT listing_id) AS distinct_ids,
       count_if(date_parsed IS NOT NULL AND date_diff('day', date_parsed, CAST(load_timestamp AS DATE)) > 30) AS late_rows,
       count_if(date_parsed IS NULL) AS unparsed_dates
FROM prep GROUP BY 1
