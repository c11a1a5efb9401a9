SELECT row_id, assigned_factory_id, assigned_factory_name, factory_lat, factory_lon FROM (
{feature_stages}
)
