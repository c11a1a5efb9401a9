SELECT row_id, row_number() OVER (ORDER BY u, row_id)::INT AS sample_rank
FROM (SELECT row_id, ((('0x' || substr(md5('42:sample:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5)
                      / 4294967296.0) AS u
      FROM ({clean_order_lines}))
ORDER BY u, row_id
LIMIT 2000
