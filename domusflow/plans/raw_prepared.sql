-- Raw listings with the normalised keys and masked values the fill
-- statistics and the cleaning share (DuckDB SQL over listing_raw and type_bounds).
SELECT *, CASE WHEN price_parsed >= 1000 THEN price_parsed END AS price_ok,
    (SELECT CASE WHEN d >= DATE '0001-01-01' THEN d END FROM (SELECT coalesce(
                CASE WHEN regexp_full_match(listing_date, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') THEN try_cast(
                    regexp_extract(listing_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END,
                CASE WHEN regexp_full_match(listing_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})') THEN try_cast(
                    regexp_extract(listing_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE) END,
                CASE WHEN regexp_full_match(listing_date, '([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})') THEN try_cast(
                    regexp_extract(listing_date, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$', 3) || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$', 1), 2, '0') AS DATE) END,
                CASE WHEN regexp_full_match(listing_date, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})') THEN try_cast(
                    regexp_extract(listing_date, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', 3) || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', 2), 2, '0') || '-' ||
                    lpad(regexp_extract(listing_date, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', 1), 2, '0') AS DATE) END
            ) AS d)) AS date_parsed
FROM (
SELECT r.*,
        lower(trim(r.property_type, ' ')) AS type,
        trim(r.city, ' ') AS city_key,
        CASE WHEN r.year_built IS NULL OR isnan(r.year_built) THEN 'before-1990'
             WHEN r.year_built >= 2020 THEN '2020+'
             WHEN r.year_built >= 2010 THEN '2010-2019'
             WHEN r.year_built >= 2000 THEN '2000-2009'
             WHEN r.year_built >= 1990 THEN '1990-1999'
             ELSE 'before-1990' END AS year_range,
        lower(trim(r.heating_type, ' ')) AS heating_key,
        CASE WHEN r.surface_m2 IS NULL OR isnan(r.surface_m2) THEN 'small'
             WHEN r.surface_m2 > 150 THEN 'large'
             WHEN r.surface_m2 > 100 THEN 'medium-large'
             WHEN r.surface_m2 > 50 THEN 'medium'
             ELSE 'small' END AS surface_range,
        CASE WHEN r.surface_m2 IS NULL OR isnan(r.surface_m2) OR r.surface_m2 = 9999 THEN NULL
             WHEN b.surface_min IS NOT NULL AND (r.surface_m2 < b.surface_min OR r.surface_m2 > b.surface_max) THEN NULL
             ELSE r.surface_m2 END AS surface_ok,
        CASE WHEN r.num_rooms IS NULL OR isnan(r.num_rooms) THEN NULL
             WHEN b.room_cap IS NOT NULL AND r.num_rooms > b.room_cap THEN NULL
             ELSE r.num_rooms END AS rooms_ok,
        CASE WHEN regexp_full_match(trim(replace(r.price, ' EUR', ''), ' '),
                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(trim(replace(r.price, ' EUR', ''), ' ') AS DOUBLE))
             THEN try_cast(trim(replace(r.price, ' EUR', ''), ' ') AS DOUBLE) END AS price_parsed,
        CASE WHEN r.neighborhood IS NOT NULL AND trim(r.neighborhood, ' ') <> ''
             THEN lower(trim(r.neighborhood, ' ')) END AS neighborhood_vote,
        CASE WHEN r.heating_type IS NOT NULL AND trim(r.heating_type, ' ') <> ''
             THEN lower(trim(r.heating_type, ' ')) END AS heating_vote,
        CASE WHEN r.energy_rating IS NOT NULL AND trim(r.energy_rating, ' ') <> ''
              AND upper(trim(r.energy_rating, ' ')) <> 'UNKNOWN'
             THEN upper(trim(r.energy_rating, ' ')) END AS rating_vote,
        CASE WHEN lower(trim(r.parking, ' ')) IN ('yes', '1') THEN 'YES'
             WHEN lower(trim(r.parking, ' ')) IN ('no', '0') THEN 'NO' END AS parking_vote
    FROM listing_raw r
    LEFT JOIN type_bounds b ON lower(trim(r.property_type, ' ')) = b.property_type
)
