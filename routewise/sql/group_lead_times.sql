SELECT row_id, avg_factory_lead_time, avg_region_lead_time, avg_shipmode_lead_time FROM (
{feature_stages}
)
