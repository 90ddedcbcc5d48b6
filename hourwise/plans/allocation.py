"""Charging monthly cloud spend back to accounts and teams, from the current billing lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.functions.json import whole_object
from hourwise.functions.numeric import is_finite
from hourwise.plans.cost_series import current_lines, plain_name

UNTAGGED = "untagged"
SERVICES = {"vm": "vm", "storage": "storage", "network": "network", "kubernetes": "kubernetes", "k8s": "kubernetes"}


def team_of(tags: Column) -> Column:
    """The text under the key ``team``, exactly as written; ``untagged`` where there is none."""
    team = whole_object(tags, "team variant")["team"]
    text = F.when(F.schema_of_variant(team) == "STRING", F.try_variant_get(team, "$", "string"))
    return F.when(text != "", text).otherwise(F.lit(UNTAGGED))


def service_of(name: Column) -> Column:
    """One of the known services, or ``other``."""
    plain, out = plain_name(name), F.lit("other")
    for written, service in SERVICES.items():
        out = F.when(plain == written, service).otherwise(out)
    return out


def cost_allocation_report(records: DataFrame) -> DataFrame:
    """Charges, credits and line counts per month, account, team, provider and service.

    Every current billing line counts in exactly one row. Lines without a usable cost add 0 and are counted as
    ``n_unpriced``. Amounts are summed as decimals, so the order of lines does not matter.
    """
    lines = current_lines(records.select("record_id", "ingested_at", "series_id", "usage_start", "provider", "service_type", "cost", "tags"))
    cost, priced = F.col("cost").cast("decimal(38,18)"), is_finite("cost")
    groups = lines.select(
        F.trunc("usage_start", "month").alias("month"), F.substring_index("series_id", "/", 1).alias("account"),
        team_of(F.col("tags")).alias("team"), plain_name(F.col("provider")).alias("provider"), service_of(F.col("service_type")).alias("service"),
        F.when(priced, F.greatest(cost, F.lit(0))).alias("charge"), F.when(priced, F.least(cost, F.lit(0))).alias("credit"))
    charges, credits = (F.coalesce(F.sum(c), F.lit(0)) for c in ("charge", "credit"))
    return groups.groupBy("month", "account", "team", "provider", "service").agg(
        charges.cast("double").alias("charges"), credits.cast("double").alias("credits"), (charges + credits).cast("double").alias("net"),
        F.count("*").alias("n_lines"), F.count_if(F.col("charge").isNull()).alias("n_unpriced"))


# DuckDB statement of the same report over the raw ``cost_records`` table.
_CUT = "lower(trim({}, ' ' || chr(9) || chr(10) || chr(13)))"
COST_ALLOCATION_REPORT_SQL = f"""
WITH cur AS (SELECT * FROM cost_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1),
l AS (
  SELECT CAST(date_trunc('month', usage_start) AS DATE) AS month, split_part(series_id, '/', 1) AS account,
         CASE WHEN json_valid(tags) AND json_type(tags) = 'OBJECT' AND json_type(tags, '$.team') = 'VARCHAR'
              THEN coalesce(nullif(tags ->> '$.team', ''), 'untagged') ELSE 'untagged' END AS team,
         {_CUT.format('provider')} AS provider,
         CASE WHEN {_CUT.format('service_type')} = 'k8s' THEN 'kubernetes'
              WHEN {_CUT.format('service_type')} IN ('vm', 'storage', 'network', 'kubernetes') THEN {_CUT.format('service_type')} ELSE 'other' END AS service,
         CASE WHEN NOT (isnan(cost) OR isinf(cost)) THEN CAST(cost AS DECIMAL(38,18)) END AS cost
  FROM cur)
SELECT month, account, team, provider, service, CAST(coalesce(sum(cost) FILTER (WHERE cost > 0), 0) AS DOUBLE) AS charges,
       CAST(coalesce(sum(cost) FILTER (WHERE cost < 0), 0) AS DOUBLE) AS credits, CAST(coalesce(sum(cost), 0) AS DOUBLE) AS net,
       count(*) AS n_lines, count(*) - count(cost) AS n_unpriced
FROM l GROUP BY ALL
"""
