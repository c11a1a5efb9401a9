SELECT row_number() OVER (ORDER BY lines DESC, customer_lat, customer_lon, factory_lat, factory_lon)::INT AS rank,
       customer_lat, customer_lon, factory_lat, factory_lon, lines
FROM (SELECT customer_lat, customer_lon, factory_lat, factory_lon, count(*)::BIGINT AS lines
      FROM ({build_feature_table})
      WHERE customer_lat IS NOT NULL AND customer_lon IS NOT NULL AND factory_lat IS NOT NULL AND factory_lon IS NOT NULL
      GROUP BY ALL)
ORDER BY lines DESC, customer_lat, customer_lon, factory_lat, factory_lon
LIMIT 40
