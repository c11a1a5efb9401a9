SELECT row_id, regional_demand, product_popularity FROM (
{feature_stages}
)
