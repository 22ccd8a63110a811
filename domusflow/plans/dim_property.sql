-- Property-profile dimension (DuckDB SQL over silver).
SELECT row_number() OVER (ORDER BY property_type ASC NULLS LAST, condition ASC NULLS LAST,
                          heating_type ASC NULLS LAST, parking ASC NULLS LAST,
                          energy_rating ASC NULLS LAST) AS property_key,
       property_type, condition, heating_type, parking, energy_rating
FROM (SELECT DISTINCT property_type, condition, heating_type, parking, energy_rating FROM silver)
