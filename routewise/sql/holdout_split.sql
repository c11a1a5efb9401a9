-- Keyed split: test when u('split') < 0.2, else fold floor(5 u('fold')).
SELECT row_id, u_split < 0.2 AS is_test,
       CASE WHEN u_split >= 0.2 THEN floor(5 * u_fold)::INT END AS fold
FROM (
  SELECT row_id,
    ((('0x' || substr(md5('42:split:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u_split,
    ((('0x' || substr(md5('42:fold:' || row_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0) AS u_fold
  FROM (
{clean_order_lines}
  )
)
