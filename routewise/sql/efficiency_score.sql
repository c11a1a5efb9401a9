SELECT row_id, shipping_efficiency_score FROM (
{feature_stages}
)
