SELECT order_id FROM (
  SELECT order_id FROM (
    SELECT order_id, ((('0x' || substr(md5('1:sample:' || order_id), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS v
    FROM (SELECT DISTINCT order_id FROM ({clean_order_lines}) WHERE order_id IS NOT NULL)
  ) ORDER BY v, order_id LIMIT 500
) ORDER BY order_id
