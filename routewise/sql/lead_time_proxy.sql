SELECT row_id, simulated_lead_time_days FROM (
{feature_stages}
)
