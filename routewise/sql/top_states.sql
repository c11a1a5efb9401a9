SELECT row_number() OVER (ORDER BY orders DESC, state_province)::INT AS rank, state_province, orders, sales
FROM ({state_summary})
ORDER BY orders DESC, state_province
LIMIT 10
