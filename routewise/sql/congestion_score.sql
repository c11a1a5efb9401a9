SELECT row_id, route_congestion_score FROM (
{feature_stages}
)
