"""Forecasts with a user's own model, replayed served forecasts, and the ranking of saved models."""

import datetime
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from hourwise.operators.predictors import RecentCosts, names_of
from hourwise.plans import features as fe
from hourwise.plans import forecast as fc
from hourwise.plans.cost_series import hourly_cost_series
from hourwise.sources.tables import read_table


@pytest.fixture(scope="module")
def series(spark, sf001):
    return hourly_cost_series(read_table(spark, sf001, "cost_records")).checkpoint()


def test_any_object_with_names_and_predict_is_a_model(spark, series):
    class Nothing:  # defined here, so the workers cannot import it
        feature_names = [f"f{i}" for i in range(61)]

        def predict(self, rows):
            assert rows.shape[1] == 61 and not rows.any()
            return np.zeros(len(rows))

    out = fc.predictor_forecast(series, Nothing()).collect()
    assert {r.predicted_cost for r in out} == {0.05}
    assert len(out) == 48 * series.select("series_id").distinct().count()
    first = min(out, key=lambda r: r.hour_ahead)
    assert first.ts == datetime.datetime(2024, 4, 1) and first.hour_ahead == 1

    class Wrapped:
        def get_booster(self):
            return Nothing()

    class Fitted:
        feature_names_in_ = np.array(["a", "b"])

    assert names_of(Wrapped()) == Nothing.feature_names and names_of(Fitted()) == ["a", "b"]
    with pytest.raises(TypeError):
        names_of(object())


def test_predictions_join_the_history(spark):
    costs = [float(h % 24 + 1) for h in range(400)]  # hour 399 is the 16th of its day
    rows = [("s", datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=h), h, c) for h, c in enumerate(costs)]
    out = fc.predictor_forecast(spark.createDataFrame(rows, "series_id string, ts timestamp, hour long, cost double"), RecentCosts())
    want = list(costs)
    for _ in range(48):  # features of the last hour: itself, the hour 24 before it, and the mean of the 24 before it
        want.append(max(0.5 * want[-1] + 0.3 * want[-25] + 0.2 * sum(want[-25:-1]) / 24, 0.05))
    assert [r.predicted_cost for r in out.orderBy("hour_ahead").collect()] == pytest.approx(want[400:])


def test_grouping_of_rows_into_calls_does_not_matter(spark, sf01):
    series = hourly_cost_series(read_table(spark, sf01, "cost_records")).checkpoint()
    found = []
    for size in ("1", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        out = fc.predictor_forecast(series, RecentCosts()).orderBy("series_id", "hour_ahead").collect()
        found.append([r.predicted_cost for r in out])
    assert found[0] == pytest.approx(found[1], rel=1e-12)


def walked(nodes: dict, row: dict) -> float:
    """The value at which a row's walk through one tree ends."""
    here = nodes.get(0)
    while here is not None:
        value = row.get(here.feature, 0.0)
        left = here.threshold is not None and value <= here.threshold
        there = nodes.get(here.left_node if left else here.right_node)
        if there is None:
            return here.value or 0.0
        here = there
    return 0.0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranking_equals_a_walk_per_row(spark, request, folder):
    d = request.getfixturevalue(folder)
    series = hourly_cost_series(read_table(spark, d, "cost_records")).where(F.col("hour") >= 2000).checkpoint()
    series = series.join(series.select("series_id").distinct().orderBy("series_id").limit(2), "series_id").checkpoint()
    models, nodes = read_table(spark, d, "forecast_models"), read_table(spark, d, "model_trees")
    got = {r.model_id: r for r in fc.saved_model_ranking(series, models, nodes).collect()}
    trees = defaultdict(lambda: defaultdict(dict))
    for r in nodes.collect():
        trees[r.model_id][r.tree][r.node] = r
    rows = fc.with_test_targets(fe.feature_table(series), fe.HORIZONS).collect()
    losses = {}
    for m in models.collect():
        known, found = set(fe.features_for_horizon(m.horizon)), []
        for r in (r.asDict() for r in rows if r[f"_test{m.horizon}"]):
            p = m.base_score + sum(walked(t, {n: r[n] for n in known}) for t in trees[m.model_id].values())
            over = r[f"_y{m.horizon}"] - np.expm1(max(p, 0))
            found.append(max(m.quantile * over, (m.quantile - 1) * over))
        losses[m.model_id] = np.mean(found)
        assert got[m.model_id].n == len(found) and got[m.model_id].loss == pytest.approx(losses[m.model_id])
    assert len(got) == len(losses)
    for m in got.values():
        group = sorted((o for o in got.values() if (o.horizon, o.quantile) == (m.horizon, m.quantile)), key=lambda o: o.rank)
        assert [o.rank for o in group] == list(range(1, len(group) + 1)) and all(a.loss <= b.loss for a, b in zip(group, group[1:]))
        served = [o for o in group if o.is_served]
        assert m.gain_pct == (pytest.approx(100 * (served[0].loss - m.loss) / served[0].loss) if served else None)


def test_equal_models_rank_by_version(spark, sf001, series):
    models, nodes = read_table(spark, sf001, "forecast_models"), read_table(spark, sf001, "model_trees")
    one = models.where("model_id = 'v2_h1_q50_20240320_080000' OR (horizon = 1 AND quantile = 0.5)").limit(1)
    copies = [one.withColumns({"model_id": F.lit(i), "version": F.lit(v)}) for i, v in (("a", "1"), ("b", "2"), ("c", "2"))]
    trees = nodes.join(one.select("model_id"), "model_id")
    both = [trees.withColumn("model_id", F.lit(i)).select(nodes.columns) for i in "abc"]
    out = fc.saved_model_ranking(series, copies[0].union(copies[1]).union(copies[2]), both[0].union(both[1]).union(both[2]))
    assert [r.model_id for r in out.orderBy("rank").collect()] == ["b", "c", "a"]
