"""Request validation: normalise fields, apply defaults and tag the first failing check.

Requests are rows; a bad request is kept with its ``error`` rather than failing
the job, so one malformed call never stops a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.functions.numeric import decimal_number, json_integer

PROVIDERS = ("aws", "azure")
SERVICES = ("vm", "storage", "network", "kubernetes")
MAX_HOURS = 48
DEFAULT_PROVIDER, DEFAULT_SERVICE, DEFAULT_FORECAST_HOURS, DEFAULT_SIMULATE_HOURS = "aws", "vm", 24, 24

FORECAST_PROVIDER_ERROR = "cloud_provider must be 'aws' or 'azure'"
SERVICE_ERROR = "service_type must be one of: vm, storage, network, kubernetes"
FORECAST_HOURS_ERROR = "forecast_hours must be an integer between 1 and 48"
COST_REQUIRED, COST_NOT_NUMBER, COST_NOT_POSITIVE = ("current_cost is required", "current_cost must be a number",
                                                     "current_cost must be positive")
ACTION_PROVIDER_ERROR = "provider must be 'aws' or 'azure'"
SIMULATE_HOURS_ERROR = "hours must be between 1 and 48"
UNKNOWN_KIND = "unknown kind"


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for failed, message in checks:
        out = F.when(failed, F.lit(message)) if out is None else out.when(failed, F.lit(message))
    return out


def validate_forecast_requests(requests: DataFrame) -> DataFrame:
    provider = F.coalesce(F.lower("cloud_provider"), F.lit(DEFAULT_PROVIDER))
    service = F.coalesce(F.lower("service_type"), F.lit(DEFAULT_SERVICE))
    hours_raw = F.when(F.col("forecast_hours").isNull(), F.lit(DEFAULT_FORECAST_HOURS).cast("bigint")) \
        .otherwise(json_integer("forecast_hours"))
    df = requests.select("request_id", "series_id", provider.alias("provider"), service.alias("service_type"),
                         hours_raw.alias("_h"))
    bad_provider = ~F.col("provider").isin(*PROVIDERS)
    bad_service = ~F.col("service_type").isin(*SERVICES)
    bad_hours = F.col("_h").isNull() | (F.col("_h") < 1) | (F.col("_h") > MAX_HOURS)
    error = _first_error([(bad_provider, FORECAST_PROVIDER_ERROR), (bad_service, SERVICE_ERROR),
                          (bad_hours, FORECAST_HOURS_ERROR)])
    return df.select("request_id", "series_id", "provider", "service_type",
                     F.when(~bad_provider & ~bad_service & ~bad_hours, F.col("_h")).cast("int").alias("hours"),
                     error.alias("error"))


def _unquote(c: Column) -> Column:
    """Drops one pair of surrounding double quotes."""
    return F.when(c.rlike('^"(?s:.*)"$'), F.regexp_extract(c, '^"((?s:.*))"$', 1)).otherwise(c)


def validate_action_requests(requests: DataFrame) -> DataFrame:
    provider = F.coalesce(F.lower("provider"), F.lit(DEFAULT_PROVIDER))
    kind = F.col("kind")
    cost = decimal_number(_unquote(F.col("current_cost")))
    df = requests.select("request_id", "series_id", "requested_at", "kind", provider.alias("provider"),
                         F.col("current_cost").alias("_text"), cost.alias("_cost"), "scale_factor", "hours")
    bad_provider = ~F.col("provider").isin(*PROVIDERS)
    recommend, simulate = kind == "recommend", kind == "simulate"
    sim_hours = F.coalesce(F.col("hours"), F.lit(DEFAULT_SIMULATE_HOURS))
    error = (F.when(recommend, _first_error([
        (F.col("_text").isNull(), COST_REQUIRED), (F.col("_cost").isNull(), COST_NOT_NUMBER),
        (F.col("_cost") <= 0, COST_NOT_POSITIVE), (bad_provider, ACTION_PROVIDER_ERROR)]))
        .when(simulate, _first_error([((sim_hours < 1) | (sim_hours > MAX_HOURS), SIMULATE_HOURS_ERROR),
                                      (bad_provider, ACTION_PROVIDER_ERROR)]))
        .otherwise(F.lit(UNKNOWN_KIND)))
    return df.select(
        "request_id", "kind",
        F.when(recommend, F.col("_cost")).alias("current_cost"), "provider",
        F.when(recommend, F.coalesce(F.col("scale_factor"), F.lit(1.0))).alias("scale_factor"),
        F.when(simulate, sim_hours).cast("int").alias("hours"),
        error.alias("error"), "series_id", "requested_at")


VALIDATE_FORECAST_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, series_id, coalesce(lower(cloud_provider), 'aws') AS provider,
         coalesce(lower(service_type), 'vm') AS service_type,
         CASE WHEN forecast_hours IS NULL THEN 24
              WHEN regexp_matches(forecast_hours, '^[ \\t\\n\\r]*-?(0|[1-9][0-9]*)[ \\t\\n\\r]*$')
                THEN TRY_CAST(trim(forecast_hours) AS BIGINT)
              WHEN trim(forecast_hours) = 'true' THEN 1 WHEN trim(forecast_hours) = 'false' THEN 0 END AS h
  FROM forecast_requests
), e AS (
  SELECT *, CASE WHEN provider NOT IN ('aws', 'azure') THEN 'cloud_provider must be ''aws'' or ''azure'''
                 WHEN service_type NOT IN ('vm', 'storage', 'network', 'kubernetes')
                   THEN 'service_type must be one of: vm, storage, network, kubernetes'
                 WHEN h IS NULL OR h < 1 OR h > 48 THEN 'forecast_hours must be an integer between 1 and 48'
            END AS error
  FROM r
)
SELECT request_id, series_id, provider, service_type,
       CAST(CASE WHEN error IS NULL THEN h END AS INTEGER) AS hours, error FROM e
"""

VALIDATE_ACTION_REQUESTS_SQL = """
WITH r AS (
  SELECT request_id, kind, coalesce(lower(provider), 'aws') AS provider, current_cost AS txt,
         CASE WHEN regexp_matches(current_cost, '^"(?s:.*)"$')
              THEN regexp_extract(current_cost, '^"((?s:.*))"$', 1) ELSE current_cost END AS u,
         scale_factor, coalesce(hours, 24) AS sh
  FROM action_requests
), p AS (
  SELECT *, CASE WHEN regexp_matches(u, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                 THEN TRY_CAST(trim(u) AS DOUBLE) END AS c
  FROM r
)
SELECT request_id, kind, CASE WHEN kind = 'recommend' THEN c END AS current_cost, provider,
       CASE WHEN kind = 'recommend' THEN coalesce(scale_factor, 1.0) END AS scale_factor,
       CAST(CASE WHEN kind = 'simulate' THEN sh END AS INTEGER) AS hours,
       CASE WHEN kind = 'recommend' THEN
              CASE WHEN txt IS NULL THEN 'current_cost is required'
                   WHEN c IS NULL THEN 'current_cost must be a number'
                   WHEN c <= 0 THEN 'current_cost must be positive'
                   WHEN provider NOT IN ('aws', 'azure') THEN 'provider must be ''aws'' or ''azure''' END
            WHEN kind = 'simulate' THEN
              CASE WHEN sh < 1 OR sh > 48 THEN 'hours must be between 1 and 48'
                   WHEN provider NOT IN ('aws', 'azure') THEN 'provider must be ''aws'' or ''azure''' END
            ELSE 'unknown kind' END AS error
FROM p
"""
