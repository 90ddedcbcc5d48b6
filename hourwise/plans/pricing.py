"""Rate card from the two price catalogs, and repricing per provider.

The rate instance is an m5.xlarge (4 vCPU, 16 GB) on aws and a D4s v3 on
azure; its hourly price split per vCPU and per GB gives the unit rates. A
missing, unmatched or corrupt catalog falls back to default rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.numeric import decimal_number
from hourwise.plans.alerts import AS_OF, HORIZON, PRICE_FLOOR, WEEK, hours_from
from hourwise.plans.cost_series import SPAN_START

# Exact attributes of the aws rate instance.
AWS_MATCH = {"instanceType": "m5.xlarge", "location": "US East (N. Virginia)", "operatingSystem": "Linux",
             "tenancy": "Shared", "capacitystatus": "Used"}
# The azure rate item: SKU text contained, region, price type, and a product name without Windows.
AZURE_SKU_TEXT, AZURE_REGION, AZURE_TYPE, AZURE_EXCLUDED_PRODUCT = "D4s v3", "eastus", "Consumption", "Windows"
VCPUS, MEMORY_GB = 4.0, 16.0
# provider: (vCPU-hour, memory GB-hour, storage GB-hour, network GB) defaults.
DEFAULT_RATES = {"aws": (0.048, 0.006, 0.10 / 730, 0.090), "azure": (0.053, 0.0067, 0.12 / 730, 0.087)}
BASE_CPU_RATE = 0.048

RATE_CARD_COLUMNS = ("provider", "hourly_price", "cpu_per_vcpu_hr", "mem_per_gb_hr", "storage_per_gb_hr",
                     "network_per_gb", "price_source")


def aws_instance_price(products: DataFrame) -> DataFrame:
    """One row: the first matching product's first offer's first price, or null."""
    match = None
    for field, value in AWS_MATCH.items():
        cond = F.col("attributes")[field] == F.lit(value)
        match = cond if match is None else match & cond
    first_usd = F.get(F.get(F.col("on_demand"), 0)["price_dimensions"], 0)["usd"]
    return (products.where(match).agg(F.min_by(first_usd, F.col("file_pos")).alias("txt"))
            .select(F.lit("aws").alias("provider"), decimal_number(F.col("txt")).alias("p")))


def azure_instance_price(items: DataFrame) -> DataFrame:
    cond = (F.col("skuName").contains(AZURE_SKU_TEXT) & (F.col("armRegionName") == AZURE_REGION)
            & (F.col("type") == AZURE_TYPE)
            & ~F.coalesce(F.col("productName"), F.lit("")).contains(AZURE_EXCLUDED_PRODUCT))
    return (items.where(cond)
            .agg(F.min_by(F.col("retailPrice"), F.struct("page_no", "item_no")).alias("p"))
            .select(F.lit("azure").alias("provider"), "p"))


def rate_card(products: DataFrame, items: DataFrame) -> DataFrame:
    """Two rows, aws and azure, with catalog-derived or default unit rates."""
    prices = aws_instance_price(products).unionByName(azure_instance_price(items))

    def default(i):
        out = None
        for provider, rates in DEFAULT_RATES.items():
            cond = F.col("provider") == provider
            out = F.when(cond, F.lit(rates[i])) if out is None else out.when(cond, F.lit(rates[i]))
        return out

    has_p = F.col("p").isNotNull()
    return prices.select(
        "provider", F.col("p").alias("hourly_price"),
        F.when(has_p, F.col("p") / F.lit(VCPUS)).otherwise(default(0)).alias("cpu_per_vcpu_hr"),
        F.when(has_p, F.col("p") / F.lit(MEMORY_GB)).otherwise(default(1)).alias("mem_per_gb_hr"),
        default(2).alias("storage_per_gb_hr"), default(3).alias("network_per_gb"),
        F.when(has_p, "catalog").otherwise("default").alias("price_source"))


def collect_rates(card: DataFrame) -> dict:
    """The rate card as ``{provider: row}``; it has one row per provider, so it is tiny."""
    return {r["provider"]: r.asDict() for r in card.collect()}


def rates_column(rates: dict, fields=("cpu_per_vcpu_hr", "mem_per_gb_hr")):
    return F.array(*[F.struct(F.lit(p).alias("provider"), *[F.lit(float(r[f])).alias(f) for f in fields])
                     for p, r in sorted(rates.items())])


def provider_reprice(series: DataFrame, rates: dict, as_of: str = AS_OF, span_start: str = SPAN_START,
                     horizon: int = HORIZON) -> DataFrame:
    """Same-hour-last-week base forecast priced per provider: ``max(base * cpu_rate / 0.048, 0.05)``."""
    first = hours_from(span_start, as_of) - WEEK
    rows = series.where((F.col("hour") >= first) & (F.col("hour") < first + horizon)).select(
        "series_id", (F.col("hour") - F.lit(first - 1)).cast("int").alias("hour_ahead"),
        (F.col("ts") + F.expr(f"INTERVAL {WEEK} HOURS")).alias("ts"), F.col("cost").alias("base_cost"),
        F.explode(rates_column(rates, ("cpu_per_vcpu_hr",))).alias("r"))
    return rows.select("series_id", F.col("r.provider").alias("provider"), "hour_ahead", "ts", "base_cost",
                       F.greatest(F.col("base_cost") * F.col("r.cpu_per_vcpu_hr") / F.lit(BASE_CPU_RATE),
                                  F.lit(PRICE_FLOOR)).alias("predicted_cost"))


def price_scale(rates: dict) -> dict:
    """Per provider, the CPU rate relative to the base rate the models were trained on."""
    return {p: float(r["cpu_per_vcpu_hr"]) / BASE_CPU_RATE for p, r in rates.items()}


RATE_CARD_SQL = """
WITH aws AS (
  SELECT 'aws' AS provider, arg_min(on_demand[1].price_dimensions[1].usd, file_pos) AS t
  FROM aws_products
  WHERE attributes.instanceType = 'm5.xlarge' AND attributes.location = 'US East (N. Virginia)'
    AND attributes.operatingSystem = 'Linux' AND attributes.tenancy = 'Shared' AND attributes.capacitystatus = 'Used'
), az AS (
  SELECT 'azure' AS provider, arg_min(retailPrice, page_no * 1000000 + item_no) AS p FROM azure_prices
  WHERE contains(skuName, 'D4s v3') AND armRegionName = 'eastus' AND type = 'Consumption'
    AND NOT contains(coalesce(productName, ''), 'Windows')
), pr AS (
  SELECT provider, CASE WHEN regexp_matches(t, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
                        THEN TRY_CAST(trim(t) AS DOUBLE) END AS p FROM aws
  UNION ALL SELECT provider, p FROM az
)
SELECT provider, p AS hourly_price,
       CASE WHEN p IS NOT NULL THEN p / 4 WHEN provider = 'aws' THEN 0.048::DOUBLE ELSE 0.053::DOUBLE END AS cpu_per_vcpu_hr,
       CASE WHEN p IS NOT NULL THEN p / 16 WHEN provider = 'aws' THEN 0.006::DOUBLE ELSE 0.0067::DOUBLE END AS mem_per_gb_hr,
       CASE WHEN provider = 'aws' THEN 0.10::DOUBLE / 730 ELSE 0.12::DOUBLE / 730 END AS storage_per_gb_hr,
       CASE WHEN provider = 'aws' THEN 0.090::DOUBLE ELSE 0.087::DOUBLE END AS network_per_gb,
       CASE WHEN p IS NOT NULL THEN 'catalog' ELSE 'default' END AS price_source
FROM pr
"""

# DuckDB statement over ``cost_series`` and the raw catalogs.
PROVIDER_REPRICE_SQL = f"""
WITH rc AS ({RATE_CARD_SQL})
SELECT s.series_id, rc.provider, CAST(s.hour - 2015 AS INTEGER) AS hour_ahead, s.ts + INTERVAL 168 HOUR AS ts,
       s.cost AS base_cost, greatest(s.cost * rc.cpu_per_vcpu_hr / 0.048, 0.05) AS predicted_cost
FROM cost_series s, rc WHERE s.hour BETWEEN 2016 AND 2063
"""
