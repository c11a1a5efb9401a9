SELECT row_id, operational_risk_score FROM (
{feature_stages}
)
