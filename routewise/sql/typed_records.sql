-- Every delivered record after trimming and date parsing.
SELECT row_id,
  regexp_replace(order_id, '^{ws}+|{ws}+$', '', 'g') AS order_id,
  CASE WHEN regexp_full_match(regexp_replace(order_date, '^{ws}+|{ws}+$', '', 'g'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
       THEN try_strptime(regexp_replace(order_date, '^{ws}+|{ws}+$', '', 'g'), '%d-%m-%Y')::DATE END AS order_date,
  CASE WHEN regexp_full_match(regexp_replace(ship_date, '^{ws}+|{ws}+$', '', 'g'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
       THEN try_strptime(regexp_replace(ship_date, '^{ws}+|{ws}+$', '', 'g'), '%d-%m-%Y')::DATE END AS ship_date,
  regexp_replace(ship_mode, '^{ws}+|{ws}+$', '', 'g') AS ship_mode,
  regexp_replace(customer_id, '^{ws}+|{ws}+$', '', 'g') AS customer_id,
  regexp_replace(country_region, '^{ws}+|{ws}+$', '', 'g') AS country_region,
  regexp_replace(city, '^{ws}+|{ws}+$', '', 'g') AS city,
  regexp_replace(state_province, '^{ws}+|{ws}+$', '', 'g') AS state_province,
  regexp_replace(postal_code, '^{ws}+|{ws}+$', '', 'g') AS postal_code,
  regexp_replace(division, '^{ws}+|{ws}+$', '', 'g') AS division,
  regexp_replace(region, '^{ws}+|{ws}+$', '', 'g') AS region,
  regexp_replace(product_id, '^{ws}+|{ws}+$', '', 'g') AS product_id,
  regexp_replace(product_name, '^{ws}+|{ws}+$', '', 'g') AS product_name,
  sales, units, gross_profit, cost, ingested_at
FROM order_lines
