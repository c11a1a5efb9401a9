SELECT row_id, n_lead, n_km, n_margin, n_ppu, n_congestion FROM (
{feature_stages}
)
