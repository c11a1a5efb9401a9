-- Factories in declared order, the first one marked as the default.
SELECT factory_ord, factory_id, factory_name, division, lat, lon, city, capacity_per_day,
       factory_ord = min(factory_ord) OVER () AS is_default
FROM factories
