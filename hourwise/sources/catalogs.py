"""Provider price catalogs: flattening, filtering and entry counts.

The offer catalog arrives as one row per product with nested on-demand offers
and price dimensions; the retail price list as pages of flat items. Positions
(``file_pos``, ``page_no``/``item_no``) stand in for file order and decide which
entry is "first".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.numeric import decimal_number
from hourwise.operators.ranking import bucketed_row_number

ATTRIBUTE_COLUMNS = (("instanceType", "instance_type"), ("location", "location"),
                     ("operatingSystem", "operating_system"), ("tenancy", "tenancy"),
                     ("capacitystatus", "capacity_status"))


def aws_catalog_flatten(products: DataFrame) -> DataFrame:
    """One row per product, on-demand offer and price dimension; every product appears."""
    attrs = [F.col("attributes")[src].alias(dst) for src, dst in ATTRIBUTE_COLUMNS]
    offers = products.select("sku", "file_pos", "service_code", *attrs,
                             F.posexplode_outer("on_demand").alias("offer_pos", "offer"))
    dims = offers.select("*", F.posexplode_outer("offer.price_dimensions").alias("dim_pos", "dim"))
    return dims.select(
        "sku", "file_pos", "service_code", *[dst for _, dst in ATTRIBUTE_COLUMNS],
        F.col("offer_pos").cast("int").alias("offer_pos"),
        F.col("offer.offer_term_code").alias("offer_term_code"),
        F.col("dim_pos").cast("int").alias("dim_pos"),
        F.col("dim.rate_code").alias("rate_code"), F.col("dim.unit").alias("unit"),
        F.col("dim.usd").alias("price_text"), decimal_number(F.col("dim.usd")).alias("price_usd"))


def azure_catalog_flatten(items: DataFrame, service: str = "Virtual Machines") -> DataFrame:
    """Pay-as-you-go items of one service in page then item order, numbered from 1."""
    kept = items.where((F.col("serviceName") == service) & (F.col("type") == "Consumption")).select(
        "page_no", "item_no", F.col("skuName").alias("sku_name"), F.col("armRegionName").alias("region"),
        F.col("productName").alias("product_name"), F.col("retailPrice").alias("retail_price"),
        F.col("unitOfMeasure").alias("unit_of_measure"))
    numbered = bucketed_row_number(kept, [], F.col("page_no"), ["item_no"], out="pos")
    return numbered.select("pos", "page_no", "item_no", "sku_name", "region", "product_name", "retail_price",
                           "unit_of_measure")


def catalog_counts(products: DataFrame, items: DataFrame) -> DataFrame:
    """Entries per provider and service, plus a total row per provider with a null service."""
    rows = (products.select(F.lit("aws").alias("provider"), F.col("service_code").alias("service"))
            .unionByName(items.select(F.lit("azure").alias("provider"), F.col("serviceName").alias("service"))))
    rolled = rows.rollup("provider", "service").agg(F.count("*").alias("n"), F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 2).select("provider", "service", F.col("n").cast("bigint").alias("n"))


AWS_FLATTEN_SQL = """
WITH o AS (
  SELECT p.*, u.offer, u.offer_pos FROM aws_products p
  LEFT JOIN LATERAL (SELECT unnest(p.on_demand) AS offer, generate_subscripts(p.on_demand, 1) - 1 AS offer_pos) u ON TRUE
), d AS (
  SELECT o.*, v.dim, v.dim_pos FROM o
  LEFT JOIN LATERAL (SELECT unnest(o.offer.price_dimensions) AS dim,
                            generate_subscripts(o.offer.price_dimensions, 1) - 1 AS dim_pos) v ON TRUE
)
SELECT sku, file_pos, service_code, attributes.instanceType AS instance_type, attributes.location AS location,
       attributes.operatingSystem AS operating_system, attributes.tenancy AS tenancy,
       attributes.capacitystatus AS capacity_status, CAST(offer_pos AS INTEGER) AS offer_pos,
       offer.offer_term_code AS offer_term_code, CAST(dim_pos AS INTEGER) AS dim_pos, dim.rate_code AS rate_code,
       dim.unit AS unit, dim.usd AS price_text,
       CASE WHEN regexp_matches(dim.usd, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$')
            THEN TRY_CAST(trim(dim.usd) AS DOUBLE) END AS price_usd
FROM d
"""

AZURE_FLATTEN_SQL = """
SELECT row_number() OVER (ORDER BY page_no, item_no) AS pos, page_no, item_no, skuName AS sku_name,
       armRegionName AS region, productName AS product_name, retailPrice AS retail_price,
       unitOfMeasure AS unit_of_measure
FROM azure_prices WHERE serviceName = 'Virtual Machines' AND type = 'Consumption'
"""

CATALOG_COUNTS_SQL = """
WITH r AS (SELECT 'aws' AS provider, service_code AS service FROM aws_products
           UNION ALL SELECT 'azure', serviceName FROM azure_prices)
SELECT provider, service, count(*) AS n FROM r GROUP BY provider, service
UNION ALL SELECT provider, NULL, count(*) FROM r GROUP BY provider
"""


# ---- raw downloads ---------------------------------------------------------------------------------------

def read_aws_offer_document(spark, path: str) -> DataFrame:
    """An offer document (``products`` and ``terms.OnDemand`` maps keyed by SKU) as product rows.

    Map entries keep their order in the document, which gives ``file_pos`` and the
    order of offers and price dimensions.
    """
    from pyspark.sql import types as T
    from hourwise.sources import schemas
    attrs = schemas.AWS_ATTRIBUTES
    product = T.StructType([T.StructField("sku", T.StringType()), T.StructField("productFamily", T.StringType()),
                            T.StructField("attributes", attrs)])
    dim = T.StructType([T.StructField("rateCode", T.StringType()), T.StructField("unit", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("pricePerUnit", T.StructType([T.StructField("USD", T.StringType())]))])
    offer = T.StructType([T.StructField("offerTermCode", T.StringType()), T.StructField("effectiveDate", T.StringType()),
                          T.StructField("priceDimensions", T.MapType(T.StringType(), dim))])
    schema = T.StructType([
        T.StructField("offerCode", T.StringType()),
        T.StructField("products", T.MapType(T.StringType(), product)),
        T.StructField("terms", T.StructType([T.StructField(
            "OnDemand", T.MapType(T.StringType(), T.MapType(T.StringType(), offer)))]))])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    products = doc.select(F.posexplode(F.map_entries("products")).alias("pos", "e"), "offerCode").select(
        F.col("e.key").alias("sku"), (F.col("pos") + 1).cast("bigint").alias("file_pos"),
        F.col("offerCode").alias("service_code"), F.col("e.value.productFamily").alias("product_family"),
        F.col("e.value.attributes").alias("attributes"))
    terms = doc.select(F.explode(F.map_entries("terms.OnDemand")).alias("t")).select(
        F.col("t.key").alias("sku"),
        F.transform(F.map_values("t.value"), lambda o: F.struct(
            o["offerTermCode"].alias("offer_term_code"), o["effectiveDate"].alias("effective_date"),
            F.transform(F.map_values(o["priceDimensions"]), lambda d: F.struct(
                d["rateCode"].alias("rate_code"), d["unit"].alias("unit"), d["pricePerUnit"]["USD"].alias("usd"),
                d["description"].alias("description"))).alias("price_dimensions"))).alias("on_demand"))
    return products.join(terms, "sku", "left").select("sku", "file_pos", "service_code", "product_family",
                                                      "attributes", "on_demand")
