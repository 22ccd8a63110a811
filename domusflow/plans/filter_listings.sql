-- Listings each saved dashboard selection keeps (DuckDB SQL over star and dashboard_filters).
SELECT f.filter_id, s.listing_id, s.country, s.property_type, s.condition, s.price
FROM star s JOIN dashboard_filters f ON
    (f.countries IS NULL OR len(f.countries) = 0 OR coalesce(list_contains(f.countries, s.country), false))
    AND (f.property_types IS NULL OR len(f.property_types) = 0
         OR coalesce(list_contains(f.property_types, s.property_type), false))
    AND (f.conditions IS NULL OR len(f.conditions) = 0
         OR coalesce(list_contains(f.conditions, s.condition), false))
    AND (f.price_min IS NULL OR coalesce(s.price >= f.price_min, false))
    AND (f.price_max IS NULL OR coalesce(s.price <= f.price_max, false))
