"""Declared schemas of the raw input tables.

Reading with a declared schema keeps the plan stable when a file is missing a
column, lets Parquet prune nested fields, and avoids schema inference passes.
"""

from pyspark.sql import types as T

_S, _D, _L, _I, _TS, _B = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                           T.TimestampType(), T.BooleanType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USAGE_PAIR = _struct(("cpus", _D), ("memory", _D))

USAGE_SAMPLES = _struct(
    ("sample_id", _L), ("series_id", _S), ("machine_id", _L),
    ("start_time", _TS), ("end_time", _TS),
    ("average_usage", USAGE_PAIR), ("maximum_usage", USAGE_PAIR),
    ("cpu_usage", _S), ("memory_usage", _S),
    ("cpu_usage_distribution", T.ArrayType(_D, True)),
    ("user_name", _S),
)

COST_RECORDS = _struct(
    ("record_id", _L), ("series_id", _S), ("provider", _S), ("service_type", _S),
    ("usage_start", _TS), ("usage_end", _TS), ("cost", _D),
    ("description", _S), ("tags", _S), ("ingested_at", _TS),
)

AWS_ATTRIBUTES = _struct(
    ("instanceType", _S), ("location", _S), ("operatingSystem", _S), ("tenancy", _S),
    ("capacitystatus", _S), ("vcpu", _S), ("memory", _S),
)
AWS_PRICE_DIMENSION = _struct(("rate_code", _S), ("unit", _S), ("usd", _S), ("description", _S))
AWS_OFFER = _struct(
    ("offer_term_code", _S), ("effective_date", _S),
    ("price_dimensions", T.ArrayType(AWS_PRICE_DIMENSION, True)),
)
AWS_PRODUCTS = _struct(
    ("sku", _S), ("file_pos", _L), ("service_code", _S), ("product_family", _S),
    ("attributes", AWS_ATTRIBUTES), ("on_demand", T.ArrayType(AWS_OFFER, True)),
)

AZURE_PRICES = _struct(
    ("page_no", _L), ("item_no", _I), ("skuName", _S), ("armRegionName", _S),
    ("productName", _S), ("meterName", _S), ("type", _S), ("serviceName", _S),
    ("retailPrice", _D), ("unitOfMeasure", _S), ("currencyCode", _S),
)

FORECAST_REQUESTS = _struct(
    ("request_id", _L), ("series_id", _S), ("requested_at", _TS),
    ("cloud_provider", _S), ("service_type", _S), ("forecast_hours", _S),
)

ACTION_REQUESTS = _struct(
    ("request_id", _L), ("series_id", _S), ("requested_at", _TS), ("kind", _S),
    ("current_cost", _S), ("provider", _S), ("scale_factor", _D), ("hours", _I),
)

ALERT_DISMISSALS = _struct(
    ("event_id", _L), ("series_id", _S), ("provider", _S), ("alert_ts", _TS),
    ("op", _S), ("event_time", _TS), ("user_note", _S),
)

SCALING_ACTIONS = _struct(
    ("series_id", _S), ("episode_id", _L), ("step", _I), ("ts", _TS),
    ("start_provider", _S), ("action_id", _I), ("logged_at", _TS),
)

FORECAST_MODELS = _struct(
    ("model_id", _S), ("family", _S), ("horizon", _I), ("quantile", _D), ("version", _S),
    ("created_at", _TS), ("base_score", _D), ("feature_names", T.ArrayType(_S, True)),
)

MODEL_TREES = _struct(
    ("model_id", _S), ("horizon", _I), ("quantile", _D), ("tree", _I), ("node", _I),
    ("feature", _S), ("threshold", _D), ("left_node", _I), ("right_node", _I),
    ("value", _D), ("cover", _D),
)

POLICY_WEIGHTS = _struct(
    ("policy_id", _S), ("version", _S), ("created_at", _TS), ("action_id", _I),
    ("feature", _S), ("weight", _D),
)

BY_NAME = {
    "usage_samples": USAGE_SAMPLES,
    "cost_records": COST_RECORDS,
    "aws_products": AWS_PRODUCTS,
    "azure_prices": AZURE_PRICES,
    "forecast_requests": FORECAST_REQUESTS,
    "action_requests": ACTION_REQUESTS,
    "alert_dismissals": ALERT_DISMISSALS,
    "scaling_actions": SCALING_ACTIONS,
    "forecast_models": FORECAST_MODELS,
    "model_trees": MODEL_TREES,
    "policy_weights": POLICY_WEIGHTS,
}

COST_SERIES = _struct(("series_id", _S), ("ts", _TS), ("hour", _L), ("cost", _D))
