SELECT row_id, profitability_score FROM (
{feature_stages}
)
