-- Raw lines with both dates stripped and parsed (null when unparseable).
SELECT *,
  CASE WHEN regexp_full_match(od_txt, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
       THEN try_strptime(od_txt, '%d-%m-%Y')::DATE END AS od,
  CASE WHEN regexp_full_match(sd_txt, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
       THEN try_strptime(sd_txt, '%d-%m-%Y')::DATE END AS sd
FROM (
  SELECT *, regexp_replace(order_date, '^{ws}+|{ws}+$', '', 'g') AS od_txt,
            regexp_replace(ship_date, '^{ws}+|{ws}+$', '', 'g') AS sd_txt
  FROM order_lines
)
