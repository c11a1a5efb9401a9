-- Distance-band clusters min(floor(km / 1000), 4), ranked by mean efficiency.
WITH c AS (
  SELECT least(floor(shipping_distance_km / 1000), 4)::INT AS route_cluster, count(*)::BIGINT AS lines,
         avg(shipping_efficiency_score) AS mean_efficiency
  FROM ({build_feature_table}) WHERE shipping_distance_km IS NOT NULL GROUP BY 1
),
r AS (SELECT *, row_number() OVER (ORDER BY mean_efficiency NULLS FIRST, route_cluster) - 1 AS i,
             count(*) OVER () AS n FROM c)
SELECT route_cluster, lines, mean_efficiency,
  (['Slow / Congested', 'Below Average', 'Average', 'Above Average', 'Fast / Efficient'])
    [floor(i * 4 / greatest(n - 1, 1))::INT + 1] AS route_cluster_label
FROM r
