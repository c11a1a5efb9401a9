SELECT row_number() OVER (ORDER BY recommendations DESC, product_name)::INT AS rank,
       product_name, recommendations
FROM (
  SELECT product_name, count(*)::BIGINT AS recommendations
  FROM ({recommend_reallocations}) WHERE product_name IS NOT NULL GROUP BY product_name
)
ORDER BY recommendations DESC, product_name
LIMIT 10
