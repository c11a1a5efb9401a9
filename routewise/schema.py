"""Declared schemas of the order-line tables.

Columns are always bound by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns every order-line extract must carry, in declared order.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("order_id", T.StringType()),
    ("order_date", T.StringType()),
    ("ship_date", T.StringType()),
    ("ship_mode", T.StringType()),
    ("customer_id", T.StringType()),
    ("country_region", T.StringType()),
    ("city", T.StringType()),
    ("state_province", T.StringType()),
    ("postal_code", T.StringType()),
    ("division", T.StringType()),
    ("region", T.StringType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("sales", T.DoubleType()),
    ("units", T.LongType()),
    ("gross_profit", T.DoubleType()),
    ("cost", T.DoubleType()),
]

# The loader adds the arrival time of the extract that carried a record.
INGESTED_AT = ("ingested_at", T.TimestampType())

RAW_COLUMNS = SOURCE_COLUMNS + [INGESTED_AT]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

MONEY_COLUMNS = ["sales", "units", "gross_profit", "cost"]

CLEAN_SCHEMA = T.StructType([
    T.StructField(n, T.DateType() if n in ("order_date", "ship_date") else t, True)
    for n, t in RAW_COLUMNS
])
CLEAN_NAMES = RAW_NAMES

FACTORY_COLUMNS = ["factory_ord", "factory_id", "factory_name", "division",
                   "lat", "lon", "city", "capacity_per_day"]

FEATURE_COLUMNS = CLEAN_NAMES + [
    "customer_lat", "customer_lon",
    "assigned_factory_id", "assigned_factory_name", "factory_lat", "factory_lon",
    "shipping_distance_km",
    "sales_per_unit", "profit_margin", "cost_ratio", "profit_per_unit",
    "simulated_lead_time_days",
    "regional_demand", "product_popularity",
    "avg_factory_lead_time", "avg_region_lead_time", "avg_shipmode_lead_time",
    "factory_utilization_score",
    "shipping_efficiency_score", "profitability_score", "route_congestion_score",
    "operational_risk_score", "recommendation_confidence",
]

# Regression design: eleven numerics then four categoricals.
REGRESSION_NUMERICS = [
    "sales", "units", "cost", "sales_per_unit", "profit_margin", "cost_ratio",
    "shipping_distance_km", "regional_demand", "product_popularity",
    "factory_utilization_score", "route_congestion_score",
]
REGRESSION_CATEGORICALS = ["division", "region", "ship_mode", "assigned_factory_id"]
LEAD_TIME = "simulated_lead_time_days"

# Route-segmentation inputs.
CLUSTER_INPUTS = [
    "simulated_lead_time_days", "shipping_distance_km", "shipping_efficiency_score",
    "operational_risk_score", "profit_margin",
]
