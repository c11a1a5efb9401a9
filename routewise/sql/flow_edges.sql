WITH f AS ({build_feature_table})
SELECT 'division_factory' AS stage, division AS source, assigned_factory_name AS target, count(*)::BIGINT AS lines
FROM f WHERE division IS NOT NULL AND assigned_factory_name IS NOT NULL GROUP BY division, assigned_factory_name
UNION ALL
SELECT 'factory_region', assigned_factory_name, region, count(*)::BIGINT
FROM f WHERE assigned_factory_name IS NOT NULL AND region IS NOT NULL GROUP BY assigned_factory_name, region
