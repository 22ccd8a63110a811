-- Silver values outside their declared domains (DuckDB SQL over silver).
SELECT 'property_type' AS column_name, property_type AS value, count(*) AS rows FROM silver
WHERE property_type NOT IN ('apartment', 'house', 'villa', 'studio', 'duplex', 'penthouse') GROUP BY property_type
UNION ALL SELECT 'condition', condition, count(*) FROM silver
WHERE condition NOT IN ('New', 'Good', 'Renovated', 'Old') GROUP BY condition
UNION ALL SELECT 'parking', parking, count(*) FROM silver
WHERE parking NOT IN ('YES', 'NO', 'UNKNOWN') GROUP BY parking
UNION ALL SELECT 'energy_rating', energy_rating, count(*) FROM silver
WHERE energy_rating NOT IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') GROUP BY energy_rating
