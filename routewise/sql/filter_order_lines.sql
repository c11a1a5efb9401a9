-- (filter_id, row_id) for every line a saved filter keeps.
WITH f AS ({build_feature_table})
SELECT r.filter_id, f.row_id
FROM f, report_filters r
WHERE (r.regions IS NULL OR len(r.regions) = 0 OR coalesce(list_contains(r.regions, f.region), false))
  AND (r.divisions IS NULL OR len(r.divisions) = 0 OR coalesce(list_contains(r.divisions, f.division), false))
  AND (r.product_names IS NULL OR len(r.product_names) = 0
       OR coalesce(list_contains(r.product_names, f.product_name), false))
  AND (r.factory_names IS NULL OR len(r.factory_names) = 0
       OR coalesce(list_contains(r.factory_names, f.assigned_factory_name), false))
  AND (r.ship_modes IS NULL OR len(r.ship_modes) = 0 OR coalesce(list_contains(r.ship_modes, f.ship_mode), false))
