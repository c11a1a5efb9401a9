-- Great-circle km before imputation.
SELECT row_id, km_raw AS shipping_distance_km FROM (
{feature_stages}
)
