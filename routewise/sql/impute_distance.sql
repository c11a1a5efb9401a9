SELECT row_id, shipping_distance_km FROM (
{feature_stages}
)
