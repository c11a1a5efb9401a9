WITH f AS (
  SELECT * FROM ({build_feature_table})
  WHERE ((('0x' || substr(md5('42:split:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) >= 0.2
),
levels AS (
  SELECT DISTINCT 0 AS ci, 'division' AS col, division AS level FROM f WHERE division IS NOT NULL
  UNION SELECT DISTINCT 1, 'region', region FROM f WHERE region IS NOT NULL
  UNION SELECT DISTINCT 2, 'ship_mode', ship_mode FROM f WHERE ship_mode IS NOT NULL
  UNION SELECT DISTINCT 3, 'assigned_factory_id', assigned_factory_id FROM f WHERE assigned_factory_id IS NOT NULL
)
SELECT col || '_' || level AS indicator, col, level,
       (10 + row_number() OVER (ORDER BY ci, level COLLATE "C"))::INT AS position
FROM levels
