-- Mean property age overall and per type (DuckDB SQL over star).
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS property_type, count(property_age) AS listings,
       (CAST(CAST(sum(CAST(property_age AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(property_age)) AS avg_property_age FROM star
UNION ALL
SELECT 'type', property_type, count(property_age), (CAST(CAST(sum(CAST(property_age AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) / count(property_age)) FROM star GROUP BY property_type
