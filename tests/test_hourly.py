"""Dense hourly sums: their rows, and how Spark lays them out."""

from hourwise.operators.hourly import dense_hourly_sum


def test_every_key_has_all_hours_and_none_is_shuffled_empty(spark):
    rows = [("a", 1, 0.5), ("a", 1, 0.25), ("a", 3, None), ("b", 0, -2.0), (None, 2, 4.0)]
    dense = dense_hourly_sum(spark.createDataFrame(rows, "series_id string, at int, amount double"), ["series_id"], "at", "amount", 4)
    assert {(r.series_id, r.hour): r.cost for r in dense.collect()} == {
        **{(s, h): 0.0 for s in ("a", "b", None) for h in range(4)}, ("a", 1): 0.75, ("b", 0): -2.0, (None, 2): 4.0}
    assert dense.count() == 12
    plan = dense._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate"), "the hours are laid out after the last aggregation"
