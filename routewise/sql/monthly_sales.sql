SELECT strftime(order_date, '%Y-%m') AS order_month, sum(sales) AS sales, sum(gross_profit) AS gross_profit
FROM ({build_feature_table})
WHERE order_date IS NOT NULL
GROUP BY order_month
