import numpy as np
from pyspark.sql import functions as F

from hourwise.plans import pricing as PR
from hourwise.plans import usage as US
from hourwise.plans import validation as VA
from hourwise.sources import catalogs as CAT
from hourwise.sources.tables import read_table
from tests.conftest import duck, duck_rows, rows_of


def test_catalogs_match_sql(spark, odd):
    con = duck(odd)
    aws = read_table(spark, odd, "aws_products")
    az = read_table(spark, odd, "azure_prices")
    cols = ["sku", "file_pos", "offer_pos", "dim_pos", "capacity_status", "price_text", "price_usd"]
    assert rows_of(CAT.aws_catalog_flatten(aws), cols) == duck_rows(con, CAT.AWS_FLATTEN_SQL, cols)
    cols = ["pos", "page_no", "item_no", "sku_name", "region", "product_name", "retail_price"]
    assert rows_of(CAT.azure_catalog_flatten(az), cols) == duck_rows(con, CAT.AZURE_FLATTEN_SQL, cols)
    cols = ["provider", "service", "n"]
    assert rows_of(CAT.catalog_counts(aws, az), cols) == duck_rows(con, CAT.CATALOG_COUNTS_SQL, cols)


def test_rate_card_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        card = PR.rate_card(read_table(spark, d, "aws_products"), read_table(spark, d, "azure_prices"))
        cols = list(PR.RATE_CARD_COLUMNS)
        assert rows_of(card, cols) == duck_rows(duck(d), PR.RATE_CARD_SQL, cols)


def test_rate_card_falls_back_without_catalogs(spark, sf01):
    empty_aws = read_table(spark, sf01, "aws_products").limit(0)
    empty_az = read_table(spark, sf01, "azure_prices").limit(0)
    rates = PR.collect_rates(PR.rate_card(empty_aws, empty_az))
    assert rates["aws"]["cpu_per_vcpu_hr"] == 0.048 and rates["azure"]["mem_per_gb_hr"] == 0.0067
    assert {r["price_source"] for r in rates.values()} == {"default"}


def test_matched_price_splits(spark):
    rows = [("S1", 1, "AmazonEC2", "Compute", ("m5.xlarge", "US East (N. Virginia)", "Linux", "Shared", "Used",
                                                 "4", "16 GiB"),
             [("T", "d", [("R", "Hrs", "0.192", "x")])])]
    from hourwise.sources import schemas
    aws = spark.createDataFrame(rows, schemas.AWS_PRODUCTS)
    az = spark.createDataFrame([], schemas.AZURE_PRICES)
    rates = PR.collect_rates(PR.rate_card(aws, az))
    assert abs(rates["aws"]["cpu_per_vcpu_hr"] - 0.048) < 1e-12 and abs(rates["aws"]["mem_per_gb_hr"] - 0.012) < 1e-12


def test_forecast_request_validation_matches_sql(spark, odd):
    got = VA.validate_forecast_requests(read_table(spark, odd, "forecast_requests"))
    cols = ["request_id", "series_id", "provider", "service_type", "hours", "error"]
    assert rows_of(got, cols) == duck_rows(duck(odd), VA.VALIDATE_FORECAST_REQUESTS_SQL, cols)


def test_action_request_edges(spark):
    # Made-up requests covering each validation branch.
    rows = [(1, "s", None, "recommend", None, None, None, None), (2, "s", None, "recommend", "abc", None, None, None),
            (3, "s", None, "recommend", "0", None, None, None), (4, "s", None, "recommend", '"1.5"', "AZURE", None, None),
            (5, "s", None, "recommend", "2e1", " aws", 2.0, None), (6, "s", None, "simulate", None, None, None, 72),
            (7, "s", None, "simulate", None, "gcp", None, None), (8, "s", None, "other", "1", None, None, None)]
    df = spark.createDataFrame(rows, "request_id bigint, series_id string, requested_at timestamp, kind string, "
                                     "current_cost string, provider string, scale_factor double, hours int")
    got = {r.request_id: r for r in VA.validate_action_requests(df).collect()}
    assert got[1].error == VA.COST_REQUIRED and got[2].error == VA.COST_NOT_NUMBER
    assert got[3].error == VA.COST_NOT_POSITIVE and got[3].current_cost == 0.0
    assert got[4].error is None and got[4].current_cost == 1.5 and got[4].provider == "azure"
    assert got[5].error == VA.ACTION_PROVIDER_ERROR and got[5].scale_factor == 2.0
    assert got[6].error == VA.SIMULATE_HOURS_ERROR and got[6].current_cost is None
    assert got[7].error == VA.ACTION_PROVIDER_ERROR and got[7].hours == 24
    assert got[8].error == VA.UNKNOWN_KIND


def test_usage_ingest_bounds_and_order(spark, odd):
    usage = read_table(spark, odd, "usage_samples")
    got = US.usage_trace_ingest(usage)
    stats = got.agg(F.min("cpu_usage"), F.max("cpu_usage"), F.min("memory_usage"), F.max("memory_usage"),
                    F.count("*"), F.countDistinct("sample_id")).first()
    assert stats[0] >= 3.2 and stats[1] <= 64 and stats[2] >= 12.8 and stats[3] <= 256 and stats[4] == stats[5]
    pdf = got.toPandas().sort_values(["series_id", "start_time", "sample_id"])
    for _, g in pdf.groupby("series_id"):
        assert (g["hour_index"].to_numpy() == np.arange(len(g))).all()


def test_nested_mean_example(spark):
    df = spark.createDataFrame([(([1.0, 3.0], "x"),), ((None, None),), ((([]), "y"),)],
                               "c struct<a: array<double>, b: string>")
    got = [r.m for r in df.select(US.nested_mean(F.col("c"), df.schema["c"].dataType).alias("m")).collect()]
    assert got == [1.0, 0.0, 0.0]


def test_trace_sample_is_uniform_and_ordered(spark, sf01):
    usage = read_table(spark, sf01, "usage_samples")
    k = 3000
    got = US.trace_sample(usage, k=k).toPandas().sort_values("pos")
    assert len(got) == k and (got["pos"].to_numpy() == np.arange(1, k + 1)).all()
    assert got["sample_id"].is_monotonic_increasing
    src = usage.groupBy("series_id").count().toPandas().set_index("series_id")["count"]
    p = src / src.sum()
    q = got["series_id"].value_counts() / k
    for sid, share in p.items():
        assert abs(q.get(sid, 0.0) - share) <= 4 * np.sqrt(share * (1 - share) / k) + 1 / k


def test_forecast_hours_json_forms(spark):
    # Made-up request bodies covering the JSON forms of forecast_hours.
    texts = [None, "24", " 7 ", "12.0", '"24"', "true", "false", "abc", "0", "72", "-3", "1e1", "048"]
    rows = [(i, "s", None, "aws", "vm", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id bigint, series_id string, requested_at timestamp, "
                                     "cloud_provider string, service_type string, forecast_hours string")
    got = {r.request_id: (r.hours, r.error) for r in VA.validate_forecast_requests(df).collect()}
    ok = {0: 24, 1: 24, 2: 7, 5: 1}
    for i in range(len(texts)):
        if i in ok:
            assert got[i] == (ok[i], None), (texts[i], got[i])
        else:
            assert got[i] == (None, VA.FORECAST_HOURS_ERROR), (texts[i], got[i])


def test_offer_document_reads_into_products(spark, tmp_path):
    import json
    from hourwise.sources import catalogs as CAT2
    # A made-up offer document with two products, one without on-demand terms.
    doc = {"offerCode": "AmazonEC2",
           "products": {"SKU1": {"sku": "SKU1", "productFamily": "Compute Instance",
                                 "attributes": {"instanceType": "m5.xlarge", "location": "US East (N. Virginia)",
                                                "operatingSystem": "Linux", "tenancy": "Shared",
                                                "capacitystatus": "Used"}},
                        "SKU2": {"sku": "SKU2", "productFamily": "Storage", "attributes": {"location": "x"}}},
           "terms": {"OnDemand": {"SKU1": {"SKU1.T": {"offerTermCode": "T", "effectiveDate": "d", "priceDimensions": {
               "SKU1.T.R": {"rateCode": "R", "unit": "Hrs", "description": "x", "pricePerUnit": {"USD": "0.192"}}}}}}}}
    path = tmp_path / "offer.json"
    path.write_text(json.dumps(doc))
    products = CAT2.read_aws_offer_document(spark, str(path))
    rows = {r.sku: r for r in products.collect()}
    assert rows["SKU1"].file_pos == 1 and rows["SKU2"].file_pos == 2 and rows["SKU2"].on_demand is None
    from hourwise.sources import schemas
    rates = PR.collect_rates(PR.rate_card(products, spark.createDataFrame([], schemas.AZURE_PRICES)))
    assert abs(rates["aws"]["cpu_per_vcpu_hr"] - 0.048) < 1e-12
