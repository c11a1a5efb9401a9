SELECT strftime(order_date, '%Y-%m') AS order_month, count(*)::BIGINT AS lines, sum(sales) AS sales,
       sum(gross_profit) AS gross_profit, sum(units)::BIGINT AS units
FROM ({clean_order_lines})
WHERE order_date IS NOT NULL
GROUP BY order_month
