import numpy as np
import pytest
from pyspark.sql import functions as F

from hourwise.operators.trees import brute_force_shap, build_ensembles, expected_value, tree_shap
from hourwise.plans import cost_series as CS
from hourwise.plans import explain as EX
from hourwise.plans import features as FE
from hourwise.plans import forecast as FC
from hourwise.sources.tables import read_table
from tests.conftest import duck, duck_rows, rows_of

MODEL_LATEST_SQL = """
WITH m AS (SELECT * FROM forecast_models)
SELECT h.horizon,
  coalesce((SELECT model_id FROM m WHERE horizon = h.horizon AND family = 'v2' AND quantile = 0.5
            ORDER BY version DESC LIMIT 1),
           (SELECT model_id FROM m WHERE horizon = h.horizon AND family = 'v1' AND quantile = 0.5
            ORDER BY version DESC LIMIT 1)) AS point_model_id,
  (SELECT model_id FROM m WHERE horizon = h.horizon AND family = 'v2' AND quantile = 0.1
   ORDER BY version DESC LIMIT 1) AS q10,
  (SELECT model_id FROM m WHERE horizon = h.horizon AND family = 'v2' AND quantile = 0.9
   ORDER BY version DESC LIMIT 1) AS q90
FROM (SELECT DISTINCT horizon FROM m) h
"""


@pytest.fixture(scope="module")
def model_tables(spark, sf01):
    return read_table(spark, sf01, "forecast_models"), read_table(spark, sf01, "model_trees")


def _random_ensemble(rng, n_features=5, depth=4, trees=3):
    nodes, models = [], [{"model_id": "m", "base_score": 0.3, "feature_names": [f"f{i}" for i in range(n_features)]}]
    for t in range(trees):
        counter = [0]

        def grow(d, cover):
            j = counter[0]
            counter[0] += 1
            if d == depth or rng.random() < 0.2:
                nodes.append(dict(model_id="m", tree=t, node=j, feature=None, threshold=None, left_node=None,
                                  right_node=None, value=float(rng.normal()), cover=cover))
                return j
            row = dict(model_id="m", tree=t, node=j, feature=f"f{rng.integers(n_features)}",
                       threshold=float(rng.normal()), value=None, cover=cover)
            nodes.append(row)
            lc = float(rng.integers(1, 50))
            row["left_node"] = grow(d + 1, lc)
            row["right_node"] = grow(d + 1, float(rng.integers(1, 50)))
            row["cover"] = lc + nodes[[n["node"] for n in nodes if n["tree"] == t].index(row["right_node"]) +
                                      sum(1 for n in nodes if n["tree"] < t)]["cover"]
            return j
        grow(0, 1.0)
    return build_ensembles(models, nodes)["m"]


def test_tree_shap_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(3)
    for cells in (1_000_000, 40):
        monkeypatch.setattr("hourwise.operators.trees.SHAP_CELLS", cells)
        for depth in (0, 1, 4, 6):
            ens = _random_ensemble(rng, depth=depth)
            x = rng.normal(size=(7, len(ens.feature_names)))
            x[0, 0], x[1] = np.nan, -np.inf
            fast = tree_shap(ens, x)
            assert np.allclose(fast, [brute_force_shap(ens, row) for row in x], atol=1e-10)
            assert np.allclose(expected_value(ens) + fast.sum(axis=1), ens.predict_log(x), atol=1e-10)


def test_model_latest_matches_sql(spark, sf01, model_tables):
    got = FC.model_latest(model_tables[0])
    exp = duck(sf01).sql(MODEL_LATEST_SQL).fetchall()
    exp = sorted((h, p, q10 if q10 and q90 else None, q90 if q10 and q90 else None) for h, p, q10, q90 in exp)
    got = sorted((r.horizon, r.point_model_id, r.q10_model_id, r.q90_model_id) for r in got.collect())
    assert got == exp


def test_direct_forecast_expression_matches_numpy(spark, sf01, model_tables):
    series = CS.hourly_cost_series(read_table(spark, sf01, "cost_records")).cache()
    got = FC.direct_forecast(series, *model_tables).where(F.col("horizon") == 1).toPandas()
    latest, ens = FC.chosen_models(*model_tables)
    e = ens[latest[1]["point_model_id"]]
    feats = FE.feature_table(series).toPandas().set_index(["series_id", "ts"])
    x = feats.loc[list(zip(got.series_id, got.ts)), e.feature_names].to_numpy()
    assert np.allclose(got["predicted"], np.expm1(np.maximum(e.predict_log(x), 0)), rtol=1e-12)
    split = FE.chronological_split(FE.horizon_targets(series)).where("horizon = 1 AND split = 'test'")
    assert len(got) == split.count()


def test_attributions_add_up(spark, sf01, model_tables):
    series = CS.hourly_cost_series(read_table(spark, sf01, "cost_records"))
    attr = EX.feature_attributions(series, *model_tables).toPandas()
    for _, g in attr.groupby("series_id"):
        assert abs(g["base_value"].iloc[0] + g["shap"].sum() - g["log_prediction"].iloc[0]) < 1e-9
    top = EX.top_attributions(spark.createDataFrame(attr)).toPandas()
    assert top.groupby("series_id")["rank"].max().max() <= 15
    text = EX.explanation_text(spark.createDataFrame(top)).collect()
    assert all(r.explanation.endswith(".") for r in text)


def test_zero_model_forecast_is_floor(spark, sf01):
    series = CS.hourly_cost_series(read_table(spark, sf01, "cost_records"))
    names = [f"f{i}" for i in range(61)]
    models = spark.createDataFrame([("z", "v2", 1, 0.5, "20240101_000000", None, -5.0, names)],
                                   "model_id string, family string, horizon int, quantile double, version string, "
                                   "created_at timestamp, base_score double, feature_names array<string>")
    nodes = spark.createDataFrame([("z", 1, 0.5, 0, 0, None, None, None, None, 0.0, 1.0)],
                                  "model_id string, horizon int, quantile double, tree int, node int, feature string, "
                                  "threshold double, left_node int, right_node int, value double, cover double")
    got = FC.recursive_forecast(series, models, nodes, {"aws": 1.0, "azure": 1.1}).toPandas()
    assert len(got) == 48 * 2 * series.select("series_id").distinct().count()
    assert np.allclose(got["predicted_cost"], 0.05)


def test_damaged_nodes_follow_null_semantics():
    # Made-up damaged tree: the root has no threshold, so every row goes to its right child.
    models = [{"model_id": "d", "base_score": 0.0, "feature_names": ["a"]}]
    nodes = [
        dict(model_id="d", tree=0, node=0, feature="a", threshold=None, left_node=1, right_node=2, value=None, cover=10.0),
        dict(model_id="d", tree=0, node=1, feature=None, threshold=None, left_node=None, right_node=None, value=5.0,
             cover=4.0),
        dict(model_id="d", tree=0, node=2, feature="a", threshold=1.0, left_node=3, right_node=9, value=None, cover=6.0),
        dict(model_id="d", tree=0, node=3, feature=None, threshold=None, left_node=None, right_node=None, value=None,
             cover=3.0),
    ]
    ens = build_ensembles(models, nodes)["d"]
    x = np.array([[0.0], [2.0]])
    # Node 2 lacks its right child, so it is a leaf with no value: every prediction is 0.
    assert np.allclose(ens.predict_log(x), [0.0, 0.0])
    assert np.allclose(tree_shap(ens, x), [brute_force_shap(ens, row) for row in x])


def test_large_models_score_in_batches(spark, sf01, model_tables, monkeypatch):
    series = CS.hourly_cost_series(read_table(spark, sf01, "cost_records")).cache()
    compiled = FC.direct_forecast(series, *model_tables).toPandas().sort_values(["series_id", "ts", "horizon"])
    monkeypatch.setattr(FC, "EXPRESSION_NODE_LIMIT", 10)
    batched = FC.direct_forecast(series, *model_tables).toPandas().sort_values(["series_id", "ts", "horizon"])
    for c in ("predicted", "lower", "upper"):
        assert np.allclose(compiled[c].to_numpy(dtype=float), batched[c].to_numpy(dtype=float), rtol=1e-12,
                           equal_nan=True)
