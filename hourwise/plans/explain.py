"""Explanations of tree-model forecasts: exact attributions, top features, sentences, importance.

Attributions are computed for all rows of an Arrow batch at once, from the
model's root-to-leaf paths; everything after that (ranking, text, importance)
is plain DataFrame work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.numeric import round_half_away
from hourwise.operators.trees import TreeEnsemble, expected_value, leaf_paths, tree_shap
from hourwise.plans import features as fe
from hourwise.plans.forecast import chosen_models

EXPLAIN_TS = "2024-03-31 23:00:00"
TOP_K = 15
TEXT_TOP = 5
TEXT_NAMED = 2
GLOBAL_TOP = 20
NO_DOMINANT = "No dominant features identified."

ATTRIBUTION_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("feature", T.StringType()), T.StructField("feature_pos", T.IntegerType()),
    T.StructField("value", T.DoubleType()), T.StructField("shap", T.DoubleType()),
    T.StructField("base_value", T.DoubleType()), T.StructField("log_prediction", T.DoubleType()),
    T.StructField("prediction", T.DoubleType())])


def _attribution_batches(ens: TreeEnsemble, named: list[str]):
    base, m = expected_value(ens), len(named)

    def run(batches):
        paths = leaf_paths(ens)
        for pdf in batches:
            n = len(pdf)
            if not n:
                continue
            x = np.column_stack([pdf[f"_x{i}"].astype(float).to_numpy() for i in range(len(ens.feature_names))])
            logp = ens.predict_log(x)
            each = pd.DataFrame({"series_id": pdf["series_id"], "ts": pdf["ts"]}).loc[pdf.index.repeat(m)]
            yield each.assign(
                feature=np.tile(np.array(named, dtype=object), n), feature_pos=np.tile(np.arange(m, dtype=np.int32), n),
                value=x[:, :m].ravel(), shap=tree_shap(ens, x, paths)[:, :m].ravel(), base_value=base,
                log_prediction=logp.repeat(m), prediction=np.expm1(np.maximum(logp, 0.0)).repeat(m))
    return run


def feature_attributions(series: DataFrame, models: DataFrame, nodes: DataFrame, at: str = EXPLAIN_TS,
                         horizon: int = 1) -> DataFrame:
    """Per series row at ``at``: the selected point model's Shapley value for every model feature."""
    latest, ens_by_id = chosen_models(models, nodes)
    sel = latest.get(horizon)
    if not sel or not sel["point_model_id"]:
        raise ValueError(f"no point model for horizon {horizon}")
    ens = ens_by_id[sel["point_model_id"]]
    named = ens.feature_names[:ens.extra.get("n_named", len(ens.feature_names))]
    avail = set(fe.features_for_horizon(horizon))
    rows = fe.feature_table(series, at=at)
    xs = [(F.col(n) if n in avail else F.lit(0.0)).cast("double").alias(f"_x{i}")
          for i, n in enumerate(ens.feature_names)]
    rows = rows.select("series_id", "ts", *xs)
    shipped = series.sparkSession.sparkContext.broadcast(ens)

    def run(batches):
        return _attribution_batches(shipped.value, named)(batches)
    return rows.mapInPandas(run, ATTRIBUTION_SCHEMA)


def top_attributions(attr: DataFrame, k: int = TOP_K) -> DataFrame:
    rounded = attr.select("series_id", "ts", "feature", "feature_pos", round_half_away("value", 6).alias("value"),
                          round_half_away("shap", 6).alias("shap"))
    w = Window.partitionBy("series_id", "ts").orderBy(F.abs("shap").desc(), F.col("feature_pos"))
    return (rounded.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("series_id", "ts", "rank", "feature", "value", "shap",
                    F.when(F.col("shap") > 0, "increases_cost").otherwise("decreases_cost").alias("direction")))


def explanation_text(top: DataFrame, top_n: int = TEXT_TOP, named: int = TEXT_NAMED) -> DataFrame:
    """One sentence per explained row naming up to two features that raised and two that lowered the cost."""
    items = (top.where(F.col("rank") <= top_n).groupBy("series_id", "ts")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "feature", "shap"))).alias("items")))
    push = F.slice(F.filter("items", lambda e: e["shap"] > 0), 1, named)
    pull = F.slice(F.filter("items", lambda e: e["shap"] < 0), 1, named)
    up = F.when(F.size(push) > 0, F.concat(F.array_join(F.transform(push, lambda e: e["feature"]), ", "),
                                           F.lit(" increased the predicted cost")))
    down = F.when(F.size(pull) > 0, F.concat(F.array_join(F.transform(pull, lambda e: e["feature"]), ", "),
                                             F.lit(" decreased it")))
    parts = F.concat_ws(". ", up, down)
    text = F.when(parts == "", F.lit(NO_DOMINANT)).otherwise(F.concat(parts, F.lit(".")))
    return items.select("series_id", "ts", text.alias("explanation"))


def global_importance(attr: DataFrame, k: int = GLOBAL_TOP) -> DataFrame:
    """Mean absolute attribution per feature over all explained rows, top ``k``.

    The ranking window has one row per model feature, so it stays small however many
    rows were explained.
    """
    per = attr.groupBy("feature").agg(round_half_away(F.avg(F.abs("shap")), 6).alias("importance"),
                                      F.min("feature_pos").alias("feature_pos"),
                                      F.countDistinct("series_id", "ts").alias("_rows"))
    ranked = per.select("*", F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature_pos")))
                        .cast("int").alias("rank"),
                        F.max("_rows").over(Window.partitionBy()).alias("n_samples"))
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "importance",
                                                   F.col("n_samples").cast("bigint"))
