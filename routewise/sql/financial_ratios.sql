SELECT row_id, sales_per_unit, profit_margin, cost_ratio, profit_per_unit FROM (
{feature_stages}
)
