"""Row keys used to match each query's rows against its reference SQL."""

LINE = ["row_id"]

KEYS = {
    "ingest_order_lines": None,
    "load_dimensions": ["factory_id"],
    "clean_order_lines": LINE,
    "data_quality_audit": ["check_name", "col", "detail"],
    "store_reports": ["check_name", "col", "detail"],
    "geocode_customers": LINE, "assign_factories": LINE, "shipping_distance": LINE,
    "impute_distance": LINE, "financial_ratios": LINE, "lead_time_proxy": LINE,
    "demand_features": LINE, "group_lead_times": LINE, "factory_utilization": LINE,
    "minmax_scale": LINE, "efficiency_score": LINE, "profitability_score": LINE,
    "congestion_score": LINE, "risk_score": LINE, "confidence_score": LINE,
    "build_feature_table": LINE, "store_feature_table": LINE, "holdout_split": LINE,
    "rank_candidates": ["row_id", "factory_id"],
    "recommend_reallocations": LINE, "export_recommendations": LINE, "top_recommendations": LINE,
    "recommendation_coverage": [], "top_reallocated_products": ["product_name"],
    "factory_gains": ["recommended_factory"], "order_what_if": ["request_id"],
    "score_scenarios": ["scenario_id", "factory_id"],
    "factory_summary": ["factory_name"], "regional_summary": ["region"],
    "monthly_sales": ["order_month"], "monthly_lead_time": ["order_month"],
    "flow_edges": ["stage", "source", "target"], "business_leaders": [],
    "risk_overview": [], "riskiest_products": ["product_name"], "region_risk": ["region"],
    "factory_bottlenecks": ["factory_name"], "low_margin_summary": [], "low_margin_lines": LINE,
    "state_summary": ["state_province"], "top_states": ["state_province"],
    "top_routes": ["customer_lat", "customer_lon", "factory_lat", "factory_lon"],
    "factory_coverage": ["factory_name"], "filter_order_lines": ["filter_id", "row_id"],
    "executive_dashboard": ["filter_id"],
    "profile_date_gap": [], "profile_year_crosstab": ["order_year", "ship_year"],
    "profile_value_counts": ["division"], "profile_correlations": ["col_a", "col_b"],
    "profile_geo_cardinality": [], "sample_lines": LINE, "sample_order_ids": ["order_id"],
    "regression_metrics": [], "label_clusters": ["route_cluster"],
    "encode_categories": ["col", "level"], "standardize_features": ["row_id", "feature"],
    "upsert_order_lines": LINE, "streaming_line_ingest": LINE,
    "streaming_monthly_sales": ["order_month"], "streaming_what_if_reviews": ["request_id"],
    "quarantine_order_lines": None, "monthly_restatements": ["order_month", "as_of_month"],
    "check_lead_time_proxy": ["ship_mode"],
    "factory_outage_impact": ["closed_factory_id", "takeover_factory_id"], "plan_new_factory": ["state_province"],
}
