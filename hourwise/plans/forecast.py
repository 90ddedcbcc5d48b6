"""Model selection, direct scoring of test rows, and recursive forecasts with bands.

Models come from the saved model tables. Selection is an aggregation over the
metadata; scoring compiles each chosen model into a Spark expression, so
direct scoring is a projection of the feature table. The recursive forecast
runs per series in Arrow batches, with the models broadcast as flat arrays.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.numeric import exact_sum
from hourwise.operators import recursion
from hourwise.operators.predictors import LogModel
from hourwise.operators.trees import EXPRESSION_NODE_LIMIT, TreeEnsemble, ensemble_expression, load_ensembles
from hourwise.operators.windows import ordered
from hourwise.plans import features as fe
from hourwise.plans.alerts import HORIZON, PRICE_FLOOR, WEEK

LATEST_COLUMNS = ("horizon", "point_model_id", "point_family", "q10_model_id", "q90_model_id", "has_bands")


def model_latest(models: DataFrame) -> DataFrame:
    """Per horizon: newest v2 point model (else newest v1), and newest v2 q10 and q90 models."""
    def newest(cond):
        return F.max(F.when(cond, F.struct("version", "model_id")))

    fam, q = F.col("family"), F.col("quantile")
    agg = models.groupBy("horizon").agg(
        newest((fam == "v2") & (q == 0.5)).alias("v2"), newest((fam == "v1") & (q == 0.5)).alias("v1"),
        newest((fam == "v2") & (q == 0.1)).alias("q10"), newest((fam == "v2") & (q == 0.9)).alias("q90"))
    bands = F.col("q10").isNotNull() & F.col("q90").isNotNull()
    return agg.select(
        "horizon", F.coalesce(F.col("v2.model_id"), F.col("v1.model_id")).alias("point_model_id"),
        F.when(F.col("v2").isNotNull(), "v2").when(F.col("v1").isNotNull(), "v1").alias("point_family"),
        F.when(bands, F.col("q10.model_id")).alias("q10_model_id"),
        F.when(bands, F.col("q90.model_id")).alias("q90_model_id"), bands.alias("has_bands"))


def chosen_models(models: DataFrame, nodes: DataFrame) -> tuple[dict[int, dict], dict[str, TreeEnsemble]]:
    """The selection per horizon (collected; one row per horizon) and the ensembles it names."""
    latest = {r["horizon"]: r.asDict() for r in model_latest(models).collect()}
    ids = [v for r in latest.values() for v in (r["point_model_id"], r["q10_model_id"], r["q90_model_id"]) if v]
    return latest, load_ensembles(models, nodes, ids)


def served_model(models: DataFrame, nodes: DataFrame, horizon: int = 1) -> TreeEnsemble:
    """The point model that forecasts of this horizon are made with."""
    chosen = model_latest(models).where(F.col("horizon") == horizon).first()
    if chosen is None or chosen["point_model_id"] is None:
        raise ValueError(f"no horizon-{horizon} point model is saved")
    return load_ensembles(models, nodes, [chosen["point_model_id"]], complete=True)[chosen["point_model_id"]]


def _feature_reader(available):
    names = set(available)

    def col(name: str):
        return F.col(name) if name in names else F.lit(0.0)
    return col


def score_expression(ens: TreeEnsemble, available) -> F.Column:
    """``expm1(max(p, 0))`` of a model over the available feature columns.

    Models up to ``EXPRESSION_NODE_LIMIT`` nodes become one JVM expression; larger ones
    are scored in Arrow batches by the vectorised NumPy ensemble, broadcast once.
    """
    if ens.n_nodes > EXPRESSION_NODE_LIMIT:
        return batch_score_column(ens, available)
    p = ensemble_expression(ens, _feature_reader(available))
    return F.expm1(F.greatest(p, F.lit(0.0)))


def batch_score_column(ens: TreeEnsemble, available) -> F.Column:
    """A pandas UDF column scoring ``ens`` on a struct of its feature columns."""
    from pyspark.sql import SparkSession
    read = _feature_reader(available)
    shipped = SparkSession.getActiveSession().sparkContext.broadcast(ens)

    @F.pandas_udf("double")
    def score(x: pd.DataFrame) -> pd.Series:
        p = shipped.value.predict_log(x.to_numpy(dtype=float))
        return pd.Series(np.expm1(np.maximum(p, 0.0)))

    cols = [read(n).cast("double").alias(f"f{i}") for i, n in enumerate(ens.feature_names)]
    return score(F.struct(*cols))


def with_test_targets(table: DataFrame, horizons) -> DataFrame:
    """Adds per horizon the cost that many hours ahead, ``_y<h>``, and whether the row is in its test split, ``_test<h>``."""
    w = ordered(fe.KEYS, fe.ORDER)
    whole = Window.partitionBy(*fe.KEYS)
    table = table.withColumn("_r", F.row_number().over(w))
    cols = {}
    for h in horizons:
        cols[f"_y{h}"] = F.lead("cost", h).over(w)
        cols[f"_at{h}"] = F.lead("hour", h).over(w)
    table = table.withColumns(cols)
    table = table.withColumns({f"_n{h}": F.count(f"_at{h}").over(whole) for h in horizons})
    return table.withColumns({f"_test{h}": F.col(f"_at{h}").isNotNull() & (F.col("_r") > F.floor(F.col(f"_n{h}") * F.lit(fe.TRAIN_SHARE)))
                              for h in horizons})


def direct_forecast(series: DataFrame, models: DataFrame, nodes: DataFrame, horizons=fe.HORIZONS) -> DataFrame:
    """``series_id, ts, horizon, actual, predicted, lower, upper`` on the test split of every horizon."""
    latest, ens = chosen_models(models, nodes)
    hs = [h for h in horizons if h in latest and latest[h]["point_model_id"]]
    table = with_test_targets(fe.feature_table(series), hs)
    entries = []
    for h in hs:
        sel = latest[h]
        avail = fe.features_for_horizon(h)
        point = score_expression(ens[sel["point_model_id"]], avail)
        if sel["has_bands"]:
            lower = score_expression(ens[sel["q10_model_id"]], avail)
            upper = score_expression(ens[sel["q90_model_id"]], avail)
        else:
            lower = upper = F.lit(None).cast("double")
        entries.append(F.when(F.col(f"_test{h}"), F.struct(F.lit(h).alias("horizon"), F.col(f"_y{h}").alias("actual"),
                                                             point.alias("predicted"), lower.alias("lower"),
                                                             upper.alias("upper"))))
    if not entries:
        schema = "series_id string, ts timestamp, horizon int, actual double, predicted double, lower double, upper double"
        return series.sparkSession.createDataFrame([], schema)
    rows = table.select("series_id", "ts", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return rows.select("series_id", "ts", F.col("e.horizon").cast("int").alias("horizon"), "e.actual", "e.predicted",
                       "e.lower", "e.upper")


def saved_model_ranking(series: DataFrame, models: DataFrame, nodes: DataFrame) -> DataFrame:
    """Mean pinball loss of every saved model on the test split of its horizon, ranked within horizon and quantile.

    All models are scored in one pass over the feature rows, and each task returns one sum per model. Sums are taken
    over decimals, so that equal models tie.
    """
    ensembles = load_ensembles(models, nodes, [r["model_id"] for r in models.select("model_id").collect()], complete=True)
    horizons = sorted({e.horizon for e in ensembles.values()})
    known = {h: set(fe.features_for_horizon(h)) for h in horizons}
    table = with_test_targets(fe.feature_table(series), horizons)
    tests = [f"_test{h}" for h in horizons]
    rows = table.where(F.greatest(*tests, F.lit(False))).select(*fe.ALL_FEATURES, *tests, *[f"_y{h}" for h in horizons])
    shipped = series.sparkSession.sparkContext.broadcast(list(ensembles.values()))

    def losses(batches):
        for batch in batches:
            found = []
            for e in shipped.value:
                part = batch[batch[f"_test{e.horizon}"]]
                names = known[e.horizon]
                x = recursion.feature_matrix_np({n: part[n].to_numpy() for n in e.feature_names if n in names}, e.feature_names, len(part))
                over = part[f"_y{e.horizon}"].to_numpy() - np.expm1(np.maximum(e.predict_log(x), 0.0))
                found.append((e.model_id, len(part), np.maximum(e.quantile * over, (e.quantile - 1) * over).sum()))
            yield pd.DataFrame(found, columns=["model_id", "n", "loss"])

    summed = rows.mapInPandas(losses, "model_id string, n long, loss double").groupBy("model_id").agg(
        F.sum("n").alias("n"), exact_sum("loss").alias("loss"))
    served = [r[c] for r in model_latest(models).collect() for c in ("point_model_id", "q10_model_id", "q90_model_id") if r[c]]
    scored = (models.select("model_id", "horizon", "quantile", "version").join(F.broadcast(summed), "model_id", "left")
              .withColumns({"n": F.coalesce("n", F.lit(0)), "loss": F.try_divide("loss", "n"), "is_served": F.col("model_id").isin(served)}))
    group = Window.partitionBy("horizon", "quantile")
    best = F.max(F.when(F.col("is_served"), F.col("loss"))).over(group)
    return scored.select(
        "model_id", "horizon", "quantile", "version", "n", "loss",
        F.row_number().over(group.orderBy("loss", F.desc("version"), "model_id")).alias("rank"), "is_served",
        (100 * F.try_divide(best - F.col("loss"), best)).alias("gain_pct"))


# ---- recursive forecasts -------------------------------------------------------------------------------------

def history_rows(series: DataFrame, rows: int = recursion.HISTORY_ROWS) -> DataFrame:
    """Per series: its last ``rows`` costs in hour order, the EWMAs before the newest, its median and last ts.

    The array is bounded by ``rows`` whatever the series length; the EWMAs are exact
    over the whole history.
    """
    df = fe.with_ewma(series.select("series_id", "ts", "hour", "cost"))
    df = (df.withColumn("_desc", F.row_number().over(Window.partitionBy(*fe.KEYS).orderBy(F.col("hour").desc())))
          .withColumn("_median", F.median("cost").over(Window.partitionBy(*fe.KEYS))))
    recent = df.where(F.col("_desc") <= rows)
    last = F.struct(F.col("hour"), F.col("ts"), F.col("ewma_6h"), F.col("ewma_24h"), F.col("ewma_168h"))
    return recent.groupBy("series_id").agg(
        F.array_sort(F.collect_list(F.struct("hour", "cost"))).alias("_h"),
        F.max(last).alias("_last"), F.first("_median").alias("median")
    ).select("series_id", F.transform("_h", lambda x: x["cost"]).alias("history"),
             F.col("_last.ts").alias("last_ts"), F.col("_last.ewma_6h").alias("ewma_6h"),
             F.col("_last.ewma_24h").alias("ewma_24h"), F.col("_last.ewma_168h").alias("ewma_168h"), "median")


PATH_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("provider", T.StringType()),
    T.StructField("hour_ahead", T.IntegerType()), T.StructField("ts", T.TimestampType()),
    T.StructField("predicted_cost", T.DoubleType()), T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType())])


def start_arrays(pdf: pd.DataFrame, length: int) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """The histories of a batch as one matrix, their EWMAs by span, their last instants in seconds and their medians."""
    n = len(pdf)
    hist = np.full((n, length), np.nan)
    for i, h in enumerate(pdf["history"]):
        arr = np.asarray(h, dtype=float)[-length:]
        if len(arr):
            # Too-short histories repeat their oldest value, like a backward fill.
            hist[i, length - len(arr):] = arr
            hist[i, :length - len(arr)] = arr[0]
    ewma_prev = {s: pdf[f"ewma_{s}h"].astype(float).fillna(np.nan).to_numpy() for s in recursion.EWMA_SPANS}
    last = pd.to_datetime(pdf["last_ts"], utc=True)
    epoch = (last - pd.Timestamp(0, tz="UTC")).dt.total_seconds().to_numpy().astype(float)
    return hist, ewma_prev, epoch, pdf["median"].astype(float).to_numpy()


def _path_batches(ensembles: list, steps: int, floor: float, length: int):
    """A ``mapInPandas`` function running the recursion for every row of each batch."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            hist, ewma_prev, epoch, median = start_arrays(pdf, length)
            paths = recursion.recursive_paths(hist, ewma_prev, epoch, median, pdf["scale"].astype(float).to_numpy(),
                                              ensembles, steps, floor)
            mid = paths[0]
            lo = paths[1] if len(paths) > 1 else np.full_like(mid, np.nan)
            hi = paths[2] if len(paths) > 2 else np.full_like(mid, np.nan)
            ks = np.arange(1, steps + 1)
            yield pd.DataFrame({
                "series_id": np.repeat(pdf["series_id"].to_numpy(), steps),
                "provider": np.repeat(pdf["provider"].to_numpy(), steps),
                "hour_ahead": np.tile(ks, n).astype(np.int32),
                "ts": pd.to_datetime(np.repeat(epoch, steps) + np.tile(ks, n) * 3600.0, unit="s", utc=True),
                "predicted_cost": mid.ravel(), "lower": lo.ravel(), "upper": hi.ravel()})
    return run


def recursive_forecast(series: DataFrame, models: DataFrame, nodes: DataFrame, scales: dict,
                       horizon: int = HORIZON, with_bands: bool = False) -> DataFrame:
    """48 one-hour steps per series and provider with the horizon-1 models of the newest version.

    ``scales`` maps provider to the CPU price ratio; each step's prediction is
    ``max(expm1(p) * scale, 0.05)`` and is appended to that path's history. With
    ``with_bands`` the q10 and q90 models run their own paths, fed their own output.
    """
    latest, ens = chosen_models(models, nodes)
    sel = latest.get(1)
    if not sel or not sel["point_model_id"]:
        raise ValueError("no horizon-1 point model is saved")
    chosen = [ens[sel["point_model_id"]]]
    if with_bands and sel["has_bands"]:
        chosen += [ens[sel["q10_model_id"]], ens[sel["q90_model_id"]]]
    return priced_paths(history_rows(series), chosen, scales, horizon)


def priced_paths(rows: DataFrame, ensembles: list, scales: dict, steps: int = HORIZON) -> DataFrame:
    """A path per provider from each row as :func:`history_rows` has them; also for rows of a stream."""
    factors = F.array(*[F.struct(F.lit(p).alias("provider"), F.lit(float(s)).alias("scale"))
                        for p, s in sorted(scales.items())])
    rows = rows.select("*", F.explode(factors).alias("_p")).select(
        "series_id", "history", "last_ts", "ewma_6h", "ewma_24h", "ewma_168h", "median",
        F.col("_p.provider").alias("provider"), F.col("_p.scale").alias("scale"))
    shipped = rows.sparkSession.sparkContext.broadcast(ensembles)
    length = recursion.HISTORY_ROWS

    def run(batches):
        return _path_batches(shipped.value, steps, PRICE_FLOOR, length)(batches)
    return rows.mapInPandas(run, PATH_SCHEMA)


def predictor_forecast(series: DataFrame, predictor: object, steps: int = HORIZON) -> DataFrame:
    """``series_id, hour_ahead, ts, predicted_cost`` from any object with feature names and a predict method.

    Each step predicts the hour after the history from the features of its last hour. Names that this library does
    not know read as 0. The predictor travels with the job, so its class need not be installed on the workers, and its
    method is called with the rows of many series at once.
    """
    return unpriced_paths(history_rows(series), LogModel(predictor), steps)


def unpriced_paths(rows: DataFrame, model: object, steps: int = HORIZON) -> DataFrame:
    """``series_id, hour_ahead, ts, predicted_cost`` from rows as :func:`history_rows` has them, at no provider's prices."""
    rows = rows.withColumns({"provider": F.lit(None).cast("string"), "scale": F.lit(1.0)})
    run = _path_batches([model], steps, PRICE_FLOOR, recursion.HISTORY_ROWS)
    return rows.mapInPandas(run, PATH_SCHEMA).select("series_id", "hour_ahead", "ts", "predicted_cost")


def histories_before(series: DataFrame, hours: list[int], steps: int, rows: int = recursion.HISTORY_ROWS) -> DataFrame:
    """Per series and each of ``hours``, the start of a forecast from that hour on, and what came after it.

    Beside the columns of :func:`history_rows` a row has ``actual``, the costs of the next ``steps`` hours, and
    ``week_ago``, those a week before them. One pass over a dense series gives the smoothed costs at every start.
    """
    hour = F.struct("hour", "ts", "cost", *[f"ewma_{s}h" for s in recursion.EWMA_SPANS])
    packed = (fe.with_ewma(series.select("series_id", "ts", "hour", "cost")).groupBy("series_id")
              .agg(F.array_sort(F.collect_list(hour)).alias("_h"))
              .select("series_id", "_h", F.transform("_h", lambda x: x["cost"]).alias("_c"), F.explode(F.lit(hours)).alias("_from")))
    start, last = F.col("_from"), F.get("_h", F.col("_from") - 1)
    first = F.greatest(start - rows, F.lit(0))
    return packed.select(
        "series_id", F.slice("_c", first + 1, start - first).alias("history"), last["ts"].alias("last_ts"),
        *[last[f"ewma_{s}h"].alias(f"ewma_{s}h") for s in recursion.EWMA_SPANS],
        F.lit(0.0).alias("median"),  # stands in for lags that are missing in the first day only
        F.slice("_c", start + 1, F.lit(steps)).alias("actual"), F.slice("_c", start + 1 - WEEK, F.lit(steps)).alias("week_ago"))


def fixed_bands(forecast: DataFrame, band: float = 0.15) -> DataFrame:
    """``lower = 0.85 cost`` and ``upper = 1.15 cost``, rounded to 4 decimals."""
    return forecast.withColumns({
        "lower": F.round(F.col("predicted_cost") * F.lit(1 - band), 4),
        "upper": F.round(F.col("predicted_cost") * F.lit(1 + band), 4)})


def bands_or_fixed(paths: DataFrame) -> DataFrame:
    """The models' bands, rounded to 4 decimals, and fixed ones where no band models are saved."""
    fixed = fixed_bands(paths.withColumns({"_lower": F.nanvl("lower", F.lit(None)), "_upper": F.nanvl("upper", F.lit(None))}))
    return fixed.withColumns({c: F.coalesce(F.round(f"_{c}", 4), c) for c in ("lower", "upper")}).drop("_lower", "_upper")


# ---- serving-form features -------------------------------------------------------------------------------

def serving_features(series: DataFrame, target_ts: str, rows: int = recursion.SERVING_HISTORY) -> DataFrame:
    """One serving-form feature row per series from its last ``rows`` costs, for the hour ``target_ts``."""
    hist = (series.withColumn("_desc", F.row_number().over(Window.partitionBy(*fe.KEYS).orderBy(F.col("hour").desc())))
            .where(F.col("_desc") <= rows)
            .groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("hour", "cost"))).alias("_h"))
            .select("series_id", F.transform("_h", lambda x: x["cost"]).alias("history")))
    names = fe.SHORT_FEATURES
    schema = T.StructType([T.StructField("series_id", T.StringType()), T.StructField("ts", T.TimestampType())]
                          + [T.StructField(n, T.DoubleType()) for n in names])
    target = pd.Timestamp(target_ts, tz="UTC")

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            hist = np.full((n, rows), np.nan)
            for i, h in enumerate(pdf["history"]):
                arr = np.asarray(h, dtype=float)[-rows:]
                hist[i, rows - len(arr):] = arr
            feats = recursion.serving_row_features(hist, np.full(n, target.timestamp()))
            x = recursion.feature_matrix_np(feats, names, n)
            out = pd.DataFrame(x, columns=names)
            out.insert(0, "ts", target)
            out.insert(0, "series_id", pdf["series_id"].to_numpy())
            yield out
    return hist.mapInPandas(run, schema)


def answer_forecast_requests(requests: DataFrame, paths: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per valid request: its provider's forecast cut to the requested hours, with a budget summary.

    Forecasts are computed once per series and provider and joined to the requests,
    however many requests ask for the same series.
    """
    valid = requests.where(F.col("error").isNull()).select("request_id", "series_id", "provider", "service_type",
                                                           "hours")
    rows = (valid.join(paths, ["series_id", "provider"]).where(F.col("hour_ahead") <= F.col("hours"))
            .join(thresholds.select("series_id", "threshold"), "series_id", "left"))
    c4 = F.round("predicted_cost", 4)
    return rows.groupBy("request_id", "series_id", "provider", "service_type", "hours").agg(
        F.round(F.sum(c4.cast("decimal(24,4)")), 2).cast("double").alias("total_cost"),
        F.round(F.avg(c4), 4).alias("avg_cost"), F.min(c4).alias("min_cost"), F.max(c4).alias("max_cost"),
        F.round(F.first("threshold"), 4).alias("budget_threshold"),
        F.count_if(c4 > F.col("threshold")).alias("hours_over_budget"),
        F.array_sort(F.collect_list(F.struct("hour_ahead", "ts", c4.alias("predicted_cost"), "lower", "upper")))
        .alias("forecast"))


# DuckDB statements over the raw model tables.
MODEL_LATEST_SQL = """
WITH m AS (SELECT * FROM forecast_models),
pick AS (
  SELECT horizon,
         arg_max(model_id, version) FILTER (family = 'v2' AND quantile = 0.5) AS v2,
         arg_max(model_id, version) FILTER (family = 'v1' AND quantile = 0.5) AS v1,
         arg_max(model_id, version) FILTER (family = 'v2' AND quantile = 0.1) AS q10,
         arg_max(model_id, version) FILTER (family = 'v2' AND quantile = 0.9) AS q90
  FROM m GROUP BY horizon
)
SELECT horizon, coalesce(v2, v1) AS point_model_id,
       CASE WHEN v2 IS NOT NULL THEN 'v2' WHEN v1 IS NOT NULL THEN 'v1' END AS point_family,
       CASE WHEN q10 IS NOT NULL AND q90 IS NOT NULL THEN q10 END AS q10_model_id,
       CASE WHEN q10 IS NOT NULL AND q90 IS NOT NULL THEN q90 END AS q90_model_id,
       q10 IS NOT NULL AND q90 IS NOT NULL AS has_bands
FROM pick
"""

MODEL_STORE_SQL = """
SELECT m.model_id, family, version, m.horizon, m.quantile, base_score, feature_names,
       coalesce(n_trees, 0) AS n_trees, coalesce(n_nodes, 0) AS n_nodes, coalesce(n_leaves, 0) AS n_leaves
FROM forecast_models m LEFT JOIN (
  SELECT model_id, count(DISTINCT tree) AS n_trees, count(*) AS n_nodes, count(*) FILTER (feature IS NULL) AS n_leaves
  FROM model_trees GROUP BY model_id) t USING (model_id)
"""
