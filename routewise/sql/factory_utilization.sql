SELECT row_id, factory_utilization_score FROM (
{feature_stages}
)
