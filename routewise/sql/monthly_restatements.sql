-- The clean lines as of the end of each month, built anew for every month.
WITH typed AS (
{typed_records}
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS as_of
  FROM typed
),
known AS (
  SELECT DISTINCT as_of, t.* FROM months JOIN typed t ON t.ingested_at < as_of + INTERVAL 1 MONTH
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY as_of, row_id)
),
clean AS (
  SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY as_of, row_id) = 1
),
totals AS (
  SELECT order_date - (day(order_date) - 1)::INT AS ordered, as_of, count(*) AS lines, sum(sales) AS sales, coalesce(sum(gross_profit), 0) AS gross_profit
  FROM clean WHERE sales > 0 AND units > 0 AND order_date IS NOT NULL
  GROUP BY ALL
)
SELECT strftime(t.ordered, '%Y-%m') AS order_month, strftime(t.as_of, '%Y-%m') AS as_of_month, t.lines,
       round_even(t.sales, 2) AS sales, round_even(t.gross_profit, 2) AS gross_profit,
       round_even(coalesce(t.sales - p.sales, 0), 2) AS sales_change
FROM totals t LEFT JOIN totals p ON p.ordered = t.ordered AND p.as_of = t.as_of - INTERVAL 1 MONTH
