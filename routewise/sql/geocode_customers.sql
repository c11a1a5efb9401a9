SELECT row_id, customer_lat, customer_lon FROM (
{feature_stages}
)
