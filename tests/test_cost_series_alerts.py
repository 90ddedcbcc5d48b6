from pyspark.sql import functions as F

from hourwise.plans import alerts as A
from hourwise.plans import cost_series as CS
from hourwise.sources.tables import read_table
from tests.conftest import duck, duck_rows, rows_of


def _series(spark, d):
    return CS.hourly_cost_series(read_table(spark, d, "cost_records"))


def test_hourly_cost_series_matches_sql(spark, sf01):
    got = _series(spark, sf01)
    cols = ["series_id", "ts", "hour", "cost"]
    con = duck(sf01)
    assert rows_of(got, cols) == duck_rows(con, CS.HOURLY_COST_SERIES_SQL, cols)


def test_hourly_cost_series_is_dense_and_keeps_totals(spark, odd):
    got = _series(spark, odd)
    per = got.groupBy("series_id").agg(F.count("*").alias("n"), F.min("hour").alias("lo"),
                                       F.max("hour").alias("hi")).collect()
    assert per and all(r.n == 2184 and r.lo == 0 and r.hi == 2183 for r in per)
    con = duck(odd)
    expect = con.sql(f"SELECT sum(cost) FROM ({CS.HOURLY_COST_SERIES_SQL})").fetchall()[0][0]
    assert abs(got.agg(F.sum("cost")).first()[0] - expect) < 1e-6


def test_row_order_does_not_matter(spark, odd):
    records = read_table(spark, odd, "cost_records")
    a = CS.hourly_cost_series(records)
    b = CS.hourly_cost_series(records.orderBy(F.rand(7)).repartition(5))
    cols = ["series_id", "hour", "cost"]
    assert rows_of(a, cols, 12) == rows_of(b, cols, 12)


def test_budget_alert_job_matches_sql(spark, sf01):
    series = _series(spark, sf01)
    got = A.budget_alert_job(series, read_table(spark, sf01, "alert_dismissals"))
    cols = list(A.ALERT_COLUMNS)
    con = duck(sf01, {"cost_series": CS.HOURLY_COST_SERIES_SQL})
    assert rows_of(got, cols) == duck_rows(con, A.BUDGET_ALERT_JOB_SQL, cols)


def test_threshold_interpolates(spark):
    rows = [("s", i, float(i + 1)) for i in range(10)]
    df = spark.createDataFrame(rows, "series_id string, hour bigint, cost double")
    got = A.budget_threshold(df, window=10, span_hours=10).first()
    assert abs(got.threshold - 9.1) < 1e-12 and got.n_hours == 10


def test_severity_edges(spark):
    df = spark.createDataFrame([(c,) for c in (10.0, 11.0, 13.0, 13.5)], "c double")
    got = df.select(F.when(F.col("c") > 10, A.severity(F.col("c") - 10, F.lit(10.0))).alias("s"))
    assert [r.s for r in got.collect()] == [None, "medium", "high", "critical"]


def test_hot_series_is_combined_before_the_shuffle(spark):
    import datetime as dt
    from hourwise.sources import schemas
    # Made-up billing lines: series "hot" holds a third of them, spread over a few hours.
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        sid = "hot" if i % 3 == 0 else f"s{i % 50}"
        t = base + dt.timedelta(hours=i % 7)
        rows.append((i, sid, "aws", "vm", t, t, 0.5, "x", "{}", t + dt.timedelta(hours=1)))
    records = spark.createDataFrame(rows, schemas.COST_RECORDS)
    got = CS.hourly_cost_series(records)
    hot = {r.hour: r.cost for r in got.where("series_id = 'hot' AND cost > 0").collect()}
    expect = {}
    for i in range(0, 3000, 3):
        expect[i % 7] = expect.get(i % 7, 0.0) + 0.5
    assert hot == expect
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_max_by" in plan
