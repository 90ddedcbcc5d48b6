"""Job entry points: each reads the raw tables of one data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
tables as ``<name>.parquet``. Jobs that publish a table write it under the
session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from hourwise.plans import alerts as alerts_plan
from hourwise.plans import allocation as al
from hourwise.plans import backtests as bt
from hourwise.plans import cost_series as cost_plan
from hourwise.plans import decisions as dc
from hourwise.plans import explain as ex
from hourwise.plans import forecast as fc
from hourwise.plans import features as fe
from hourwise.plans import pricing as pr
from hourwise.plans import reports as rp
from hourwise.plans import training as tr
from hourwise.plans import upsert as up
from hourwise.plans import usage as us
from hourwise.plans import validation as va
from hourwise.sources import catalogs as cat
from hourwise.sources import model_store as ms
from hourwise.sources import usage_trace as ut
from hourwise.operators.metrics import error_metrics
from hourwise.operators.predictors import RecentCosts
from hourwise.session import prepare_session, work_dir
from hourwise.sources.tables import read_table, read_table_or_empty


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return cost_plan.hourly_cost_series(read_table(spark, data_dir, "cost_records"))


def hourly_cost_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly cost per series, published as a series-bucketed table and read back."""
    path = work_dir(spark, "cost_series")
    cost_plan.publish_cost_series(_series(spark, data_dir), path)
    return cost_plan.read_cost_series(spark, path)


def hourly_cost_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly cost per series and provider."""
    prepare_session(spark)
    return cost_plan.hourly_cost_by_provider(read_table(spark, data_dir, "cost_records"))


def cost_allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly charges and credits per account, team, provider and service."""
    prepare_session(spark)
    return al.cost_allocation_report(read_table(spark, data_dir, "cost_records"))


def budget_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked budget alerts for the 48 hours after the data span, minus active dismissals."""
    series = _series(spark, data_dir)
    alerts = alerts_plan.budget_alert_job(series, read_table(spark, data_dir, "alert_dismissals"))
    path = work_dir(spark, "active_alerts")
    alerts_plan.publish_alerts(alerts, path)
    return spark.read.parquet(path)


def weekly_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 48 hours after the span per series and provider, repeating the same hour a week earlier."""
    return alerts_plan.weekly_naive_forecast(_series(spark, data_dir))


def budget_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' budget threshold: the 90th percentile of its last 200 hourly costs."""
    return alerts_plan.budget_threshold(_series(spark, data_dir))


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active alert count per series within 24 hours, with the threshold used; zero when none."""
    series = _series(spark, data_dir)
    active = alerts_plan.budget_alert_job(series, read_table(spark, data_dir, "alert_dismissals"))
    return alerts_plan.alert_totals(series, active)


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget alerts of 81 past days with the costs known on each day: caught, missed and false ones per series."""
    prepare_session(spark)
    return bt.alert_backtest(read_table(spark, data_dir, "cost_records"))


_SK = ["series_id", "ts"]


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly costs 1 to 12, 24, 48, 168 and 336 hours back for every series hour."""
    return fe.with_lags(_series(spark, data_dir)).select(*_SK, *fe.lag_names(fe.LONG_LAGS))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, min and max of the previous 6 to 336 hours for every series hour."""
    return fe.with_rolling(_series(spark, data_dir)).select(*_SK, *fe.roll_names(fe.LONG_WINDOWS))


def ewma_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted averages of previous costs with spans 6, 24 and 168 hours."""
    return fe.with_ewma(_series(spark, data_dir)).select(*_SK, *fe.EWMA_NAMES)


def log_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """log1p of the 1- and 24-hour lagged cost, missing lags filled with the series median."""
    return fe.with_log_lags(_series(spark, data_dir)).select(*_SK, *fe.LOG_LAG_NAMES)


def cost_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences of previous costs over 1, 2 and 24 hours, and their acceleration."""
    return fe.with_deltas(_series(spark, data_dir)).select(
        *_SK, "cost_delta_1h", "cost_delta_2h", "cost_delta_24h", "cost_accel_1h")


def current_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cost, its log, the squared previous cost and the deviation from the 6-hour EWMA."""
    df = fe.with_current_observation(fe.with_ewma(_series(spark, data_dir), spans=(6,)))
    return df.select(*_SK, "lag_cost_0h", "lag_log_cost_0h", "lag_cost_1h_sq", "ar_residual_0h")


def range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the current cost sits within the previous 24 hours' range, between 0 and 1."""
    return fe.with_range_position(_series(spark, data_dir)).select(*_SK, "cost_pctile_24h")


def lag_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous cost relative to the mean of the previous 6 hours and the max of the previous 3."""
    return fe.with_lag_ratios(_series(spark, data_dir)).select(*_SK, "lag_ratio_1h_6h", "lag_pct_of_3h_max")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap filling shown on the lag columns."""
    names = fe.lag_names(fe.LONG_LAGS)
    return fe.fill_gaps(fe.with_lags(_series(spark, data_dir)), names).select(*_SK, *names)


def feature_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 57-column long-horizon feature set per series-hour, gaps filled and non-finite values zeroed."""
    return fe.feature_matrix(_series(spark, data_dir), long=True)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60-column short-horizon feature set per series-hour."""
    return fe.feature_matrix(_series(spark, data_dir), long=False)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday and month of every series hour with sine and cosine encodings."""
    return fe.calendar_features(_series(spark, data_dir))


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal load factor of every series hour with its CPU and memory proxies."""
    return fe.load_factor_table(_series(spark, data_dir))


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost 1, 6, 24 and 48 hours ahead of every series hour, with its log label."""
    return fe.horizon_targets(_series(spark, data_dir)).select("series_id", "ts", "horizon", "target", "label")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test parts of each series' target rows per horizon, earlier rows training."""
    return fe.chronological_split(fe.horizon_targets(_series(spark, data_dir))).select(
        "series_id", "ts", "horizon", "row_no", "split")


# ---- reports over the history and the weekly stand-in forecast ------------------------------------------

def _naive(spark: SparkSession, data_dir: str):
    series = _series(spark, data_dir)
    return series, alerts_plan.weekly_naive_forecast(series)


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, range, mean, spread and budget of each series' last 200 hourly costs."""
    return rp.history_stats(_series(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and provider over 24 forecast hours: total, mean, extremes and hours over budget."""
    series, fc = _naive(spark, data_dir)
    return rp.forecast_summary(fc, alerts_plan.budget_threshold(series), hours=24)


def provider_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """aws and azure forecast totals over 48 hours per series, the cheaper provider and the saving."""
    return rp.provider_comparison(_naive(spark, data_dir)[1], hours=48)


def hourly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both providers' forecasts side by side per hour, with a total row per series."""
    return rp.hourly_comparison(_naive(spark, data_dir)[1])


def forecast_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both providers' forecasts stacked per series, aws first, numbered within each provider."""
    return rp.forecast_union(_naive(spark, data_dir)[1])


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last 24 actual hours joined to its banded forecast, budget and weekend flags."""
    series, fc = _naive(spark, data_dir)
    return rp.forecast_timeline(series, fc, alerts_plan.budget_threshold(series))


def forecast_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the combined forecast as CSV with a header and returns the files read back."""
    path = work_dir(spark, "forecast_csv")
    rp.write_forecast_csv(_naive(spark, data_dir)[1], path)
    return rp.read_forecast_csv(spark, path)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error, log-space fit and band coverage per series and horizon on the test split."""
    return rp.forecast_accuracy(rp.weekly_naive_scored(_series(spark, data_dir)))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled accuracy per horizon against the published recursive-model figures."""
    return rp.baseline_comparison(spark, rp.weekly_naive_scored(_series(spark, data_dir)))


def variance_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' log-cost variance split into seasonal and autoregressive parts, with the explainable share."""
    return rp.variance_budget(_series(spark, data_dir))


# ---- catalogs, rates and usage ----------------------------------------------------------------------------

def _catalogs(spark: SparkSession, data_dir: str):
    prepare_session(spark)
    return (read_table_or_empty(spark, data_dir, "aws_products"),
            read_table_or_empty(spark, data_dir, "azure_prices"))


def aws_catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer catalog as one row per product, on-demand offer and price dimension."""
    return cat.aws_catalog_flatten(read_table(spark, data_dir, "aws_products"))


def azure_catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay-as-you-go virtual machine items of the retail price pages, in page order."""
    return cat.azure_catalog_flatten(read_table(spark, data_dir, "azure_prices"))


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog entries per provider and service, with a total per provider."""
    return cat.catalog_counts(read_table(spark, data_dir, "aws_products"), read_table(spark, data_dir, "azure_prices"))


def _rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.rate_card(*_catalogs(spark, data_dir))


def rate_card_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-row rate card, published to the shared folder and read back."""
    path = work_dir(spark, "rate_card")
    _rate_card(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*pr.RATE_CARD_COLUMNS)


def _rates(spark: SparkSession, data_dir: str) -> dict:
    return pr.collect_rates(_rate_card(spark, data_dir))


def provider_reprice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-hour-last-week base forecast priced per provider with the catalog CPU rate."""
    return pr.provider_reprice(_series(spark, data_dir), _rates(spark, data_dir))


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "usage_samples")


def usage_trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned usage table, published to the shared folder and read back."""
    rows = us.usage_trace_ingest(_usage(spark, data_dir))
    path = work_dir(spark, "usage_clean")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("sample_id", "series_id", "start_time", "hour_index", "ts",
                                           "cpu_usage", "memory_usage")


def sanitize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage text columns as numbers, nested cells as a mean of means, non-finite values zeroed."""
    return us.sanitize_numeric(_usage(spark, data_dir))


def trace_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded uniform sample of at most 500,000 usage lines, in input order."""
    return us.trace_sample(_usage(spark, data_dir))


def usage_priced_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vCPU-hours, GB-hours and usage cost per series and provider."""
    return us.usage_priced_cost(us.cleaned_usage(_usage(spark, data_dir)), _rates(spark, data_dir))


def json_trace_hourly_usage(spark: SparkSession, trace: str) -> DataFrame:
    """Hourly usage per series from the JSON-lines trace at ``trace``, published and read back.

    Damaged lines go unchanged to the table ``damaged_lines`` beside it and count nowhere else. The text is parsed
    once, into a table that both results are read from.
    """
    prepare_session(spark)
    root = work_dir(spark, "usage_trace")
    ut.read_usage_trace(spark, trace).write.parquet(f"{root}/lines")
    lines = spark.read.parquet(f"{root}/lines")
    lines.where("damaged IS NOT NULL").select(F.col("damaged").alias("line")).write.parquet(f"{root}/damaged_lines")
    us.hourly_usage(lines.where("damaged IS NULL")).write.parquet(f"{root}/hourly_usage")
    return spark.read.parquet(f"{root}/hourly_usage")


# ---- request validation -------------------------------------------------------------------------------------

def validate_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests normalised, defaulted and tagged with their first validation error."""
    prepare_session(spark)
    return va.validate_forecast_requests(read_table(spark, data_dir, "forecast_requests"))


def validate_action_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation and simulation requests checked, defaulted and tagged with their first error."""
    prepare_session(spark)
    return va.validate_action_requests(read_table(spark, data_dir, "action_requests")).select(
        "request_id", "kind", "current_cost", "provider", "scale_factor", "hours", "error")


# ---- saved models: store, selection, scoring and explanations -------------------------------------------

def _models(spark: SparkSession, data_dir: str):
    prepare_session(spark)
    return read_table(spark, data_dir, "forecast_models"), read_table(spark, data_dir, "model_trees")


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves every model and its nodes to a store partitioned by horizon, quantile and version, reloads, checks."""
    models, nodes = _models(spark, data_dir)
    store = work_dir(spark, "model_store")
    ms.save_models(models, nodes, store)
    back_models, back_nodes = ms.load_models(spark, store)
    if not (ms.same_rows(models, back_models) and ms.same_rows(nodes, back_nodes)):
        raise RuntimeError("the reloaded model store differs from the saved models")
    return ms.model_summary(back_models, back_nodes)


def model_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per horizon, the point model and the band models a forecast should use."""
    return fc.model_latest(_models(spark, data_dir)[0])


def direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecasts and bands in dollars for every test row of every horizon."""
    return fc.direct_forecast(_series(spark, data_dir), *_models(spark, data_dir))


def _scales(spark: SparkSession, data_dir: str) -> dict:
    return pr.price_scale(_rates(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """48 one-hour steps per series and provider, each prediction appended to the history."""
    paths = fc.recursive_forecast(_series(spark, data_dir), *_models(spark, data_dir), _scales(spark, data_dir))
    return paths.select("series_id", "provider", "hour_ahead", "ts", "predicted_cost")


def custom_predictor_forecast(spark: SparkSession, data_dir: str, predictor: object = RecentCosts()) -> DataFrame:
    """48 one-hour steps per series with the user's own model: any object with feature names and a predict method."""
    return fc.predictor_forecast(_series(spark, data_dir), predictor)


def served_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served 48-hour forecast replayed from 17 past days, with its error for each hour ahead."""
    return bt.served_forecast_backtest(_series(spark, data_dir), *_models(spark, data_dir))


def saved_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model's loss on the same recent hours, with its rank and its gain over the served one."""
    return fc.saved_model_ranking(_series(spark, data_dir), *_models(spark, data_dir))


def quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate recursive paths of the q10, point and q90 models as a band per hour."""
    return fc.recursive_forecast(_series(spark, data_dir), *_models(spark, data_dir), _scales(spark, data_dir),
                                 with_bands=True)


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley attributions of each series' last-hour forecast, in log space."""
    return ex.feature_attributions(_series(spark, data_dir), *_models(spark, data_dir))


def top_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen strongest attributions of each explained forecast, with their direction."""
    return ex.top_attributions(feature_attributions(spark, data_dir))


def explanation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per explained forecast naming the features that raised and lowered it."""
    return ex.explanation_text(top_attributions(spark, data_dir))


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty features with the largest mean absolute attribution over all explained rows."""
    return ex.global_importance(feature_attributions(spark, data_dir))


# ---- decisions --------------------------------------------------------------------------------------------

def _policy(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "policy_weights")


def decision_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven-value decision state of every series hour and provider."""
    return dc.decision_state(_series(spark, data_dir))


def action_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the four actions for every decision state under the newest saved policy."""
    return dc.action_values(dc.decision_state(_series(spark, data_dir)), _policy(spark, data_dir))


def select_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greedy action for every scored decision state, lowest action id on ties."""
    return dc.select_action(action_values(spark, data_dir))


def _costed(spark: SparkSession, data_dir: str) -> DataFrame:
    return dc.costed_steps(read_table(spark, data_dir, "scaling_actions"), _series(spark, data_dir))


def action_log_costing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged episode replayed against the unscaled series: scale, provider, penalty and cost."""
    return _costed(spark, data_dir).select(*dc.COSTED_COLUMNS)


def decision_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reward and done flag of every costed decision step."""
    return dc.decision_rewards(_costed(spark, data_dir))


def episode_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 48-hour decision episodes per series, each with 200 hours of history before it."""
    return dc.episode_windows(_series(spark, data_dir))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged episode: total and mean cost, the fixed baseline, saving, final provider and action counts."""
    return dc.backtest_summary(_costed(spark, data_dir))


def policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: reward and cost spread over episodes, saving against the baseline, action and provider shares."""
    return dc.policy_evaluation(dc.rewarded_steps(_costed(spark, data_dir)))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, episode rewards and costs in order with running success rate and moving means."""
    return dc.learning_curves(dc.rewarded_steps(_costed(spark, data_dir)))


def alert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest policy's action and reasoning for every active budget alert."""
    series = _series(spark, data_dir)
    forecast = alerts_plan.weekly_naive_forecast(series)
    active = alerts_plan.budget_alerts(forecast, alerts_plan.budget_threshold(series),
                                       read_table(spark, data_dir, "alert_dismissals"), unrounded=True)
    return dc.alert_actions(active, forecast, _policy(spark, data_dir), alerts_plan.AS_OF)


def _action_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return va.validate_action_requests(read_table(spark, data_dir, "action_requests"))


def action_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy's action, expected cost after it and saving for each valid recommendation request."""
    return dc.action_recommendations(_action_requests(spark, data_dir), _series(spark, data_dir),
                                     _policy(spark, data_dir))


def policy_simulation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid simulation request run hour by hour under the newest policy."""
    return dc.policy_simulation(_action_requests(spark, data_dir), _series(spark, data_dir), _policy(spark, data_dir))


# ---- training --------------------------------------------------------------------------------------------

def _training(spark: SparkSession, data_dir: str, horizon: int) -> DataFrame:
    return tr.training_table(_series(spark, data_dir), horizon).checkpoint()


def train_point_model(spark: SparkSession, data_dir: str, horizon: int = 1, presets: dict = tr.PRESETS) -> DataFrame:
    """Fits the point model of one horizon, saves it to a model store and reports its test error.

    ``n_train`` counts the fitted rows, without those that only decide when to stop.
    """
    table = _training(spark, data_dir, horizon)
    (model,) = tr.fit_all([(table, horizon, 0.5)], presets)
    saved = tr.save_boosted(spark, {(horizon, 0.5): model}, work_dir(spark, "trained_models"), tr.new_version())
    test = tr.score_tests(table, predicted=saved[horizon, 0.5]).withColumn("horizon", F.lit(horizon)).checkpoint()
    n_train = table.where("role = 'train' AND label IS NOT NULL").count()
    return error_metrics(test, ["horizon"], y="target", lower=None, pooled=True).select(
        "horizon", F.lit(len(model.trees)).alias("n_trees"), F.lit(n_train).cast("bigint").alias("n_train"), "mae", "mdape", "rmsle")


def train_quantile_models(spark: SparkSession, data_dir: str, horizon: int = 1, presets: dict = tr.PRESETS) -> DataFrame:
    """Fits the 0.10 and 0.90 quantile models of one horizon and reports how they do on the test split.

    One row per quantile: the shares of actuals below, and below or equal to, the prediction, and the mean
    pinball loss in dollars. Amounts under the price floor count as the floor.
    """
    table = _training(spark, data_dir, horizon)
    fitted = dict(zip([(horizon, q) for q in tr.BANDS], tr.fit_all([(table, horizon, q) for q in tr.BANDS], presets)))
    saved = tr.save_boosted(spark, fitted, work_dir(spark, "trained_models"), tr.new_version())
    test = tr.score_tests(table, low=saved[horizon, 0.1], high=saved[horizon, 0.9])
    bands = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(len(fitted[horizon, q].trees)).alias("n_trees"), F.col(c).alias("f"))
                      for q, c in zip(tr.BANDS, ("low", "high"))])
    rows = test.select("target", F.inline(bands))
    y, f = (F.greatest(c, F.lit(alerts_plan.PRICE_FLOOR)) for c in ("target", "f"))
    return rows.groupBy(F.lit(horizon).alias("horizon"), F.col("q").alias("quantile"), "n_trees").agg(
        F.avg((y < f).cast("double")).alias("below_share"), F.avg((y <= f).cast("double")).alias("at_or_below_share"),
        F.avg(F.greatest(F.col("q") * (y - f), (F.col("q") - 1) * (y - f))).alias("loss")).checkpoint()


def train_forecast_models(spark: SparkSession, data_dir: str, presets: dict = tr.PRESETS) -> DataFrame:
    """Trains 4 horizons x 3 quantiles from one feature table, saves them and writes and returns their test metrics.

    ``n_train`` counts all training rows, also those that only decide when to stop.
    """
    shared = fe.feature_table(_series(spark, data_dir)).checkpoint()
    tables = {h: tr.training_table_from(shared, h).checkpoint() for h in fe.HORIZONS}
    wanted = [(h, q) for h in fe.HORIZONS for q in (0.5, *tr.BANDS)]
    fitted = dict(zip(wanted, tr.fit_all([(tables[h], h, q) for h, q in wanted], presets)))
    store = work_dir(spark, "trained_models")
    saved = tr.save_boosted(spark, fitted, store, tr.new_version())
    scored = [tr.score_tests(t, predicted=saved[h, 0.5], lower=saved[h, 0.1], upper=saved[h, 0.9]).withColumn("horizon", F.lit(h))
              for h, t in tables.items()]
    sizes = [t.where("role != 'test'").agg(F.lit(h).alias("horizon"), F.count("*").alias("n_train")) for h, t in tables.items()]
    metrics = error_metrics(reduce(DataFrame.union, scored).checkpoint(), ["horizon"], y="target", pooled=True)
    metrics.join(reduce(DataFrame.union, sizes), "horizon").select(
        "horizon", "n_train", F.col("n").alias("n_test"), "mae", "rmse", "r2", "r2_log", "mdape", "rmsle", "coverage", "avg_width"
    ).write.parquet(f"{store}/metrics")
    return spark.read.parquet(f"{store}/metrics")


def walk_forward_validation(spark: SparkSession, data_dir: str, horizon: int = 1, folds: int = 5,
                            presets: dict = tr.PRESETS) -> DataFrame:
    """The point model refitted on growing training periods and scored on the period after each, one row per fold.

    ``naive_rmsle`` is the error of predicting the current cost.
    """
    shared = fe.feature_table(_series(spark, data_dir), fe.features_for_horizon(horizon)).checkpoint()
    tables = {i: t.checkpoint() for i, t in tr.walk_forward_tables(shared, horizon, folds).items()}
    models = tr.fit_all([(t, horizon, 0.5) for t in tables.values()], presets)
    store, version = work_dir(spark, "walk_forward"), tr.new_version()
    scored = []
    for (fold, table), model in zip(tables.items(), models):
        saved = tr.save_boosted(spark, {(horizon, 0.5): model}, f"{store}/fold={fold}", version)
        scored.append(tr.score_tests(table, predicted=saved[horizon, 0.5]).withColumn("fold", F.lit(fold)))
    sizes = [t.where("role != 'test'").agg(F.lit(i).alias("fold"), F.count("*").alias("n_train")) for i, t in tables.items()]
    tests = reduce(DataFrame.union, scored).checkpoint()
    naive = error_metrics(tests, ["fold"], y="target", yhat="cost", lower=None).select("fold", F.col("rmsle").alias("naive_rmsle"))
    return (error_metrics(tests, ["fold"], y="target", lower=None, pooled=True).join(naive, "fold")
            .join(reduce(DataFrame.union, sizes), "fold")
            .select(F.lit(horizon).alias("horizon"), "fold", "n_train", F.col("n").alias("n_test"), "mae", "mdape", "rmsle", "naive_rmsle"))


def cost_series_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges billing lines day by day into a stored series table and returns the table after the last day."""
    prepare_session(spark)
    store = up.CostSeriesStore(work_dir(spark, "cost_series_store"))
    store.merge_by_day(spark, read_table(spark, data_dir, "cost_records"))
    return store.read_series(spark)


def transition_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged steps paired with their next state and one-step Bellman target under the newest policy."""
    return dc.transition_targets(dc.rewarded_steps(_costed(spark, data_dir)), _policy(spark, data_dir))


def fit_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted Q-iteration on the logged transitions, starting from the newest policy; returns the new weights."""
    weights = _policy(spark, data_dir)
    _, initial = dc.newest_policy(weights)
    trans = dc.transition_table(dc.rewarded_steps(_costed(spark, data_dir)))
    store = work_dir(spark, "policy_rounds")
    policy, _ = dc.fit_policy(trans, initial, store=store)
    return dc.policy_rows(spark, policy, "fitted_from_log")


def policy_training_job(spark: SparkSession, data_dir: str, episodes: int = 10, rounds: int = dc.FIT_ROUNDS) -> DataFrame:
    """Learns a policy from random-action episodes of every series and evaluates it greedily on held-out episodes.

    One row per fitting round with its Bellman error, then the greedy policy's mean cost, reward and saving
    against the fixed baseline on held-out episodes, beside a random policy's. The fitted weights are saved
    under the shared folder.
    """
    series = _series(spark, data_dir)
    weights = _policy(spark, data_dir)
    _, initial = dc.newest_policy(weights)
    train_eps = dc.episode_windows(series, episodes=episodes, seed=101)
    log = dc.random_action_log(train_eps)
    trans = dc.transition_table(dc.rewarded_steps(dc.costed_steps(log, series)))
    store = work_dir(spark, "trained_policy")
    policy, stats = dc.fit_policy(trans, initial, rounds=rounds, store=store)
    dc.policy_rows(spark, policy, "trained").write.mode("overwrite").parquet(store + "/final")
    held_out = dc.episode_windows(series, episodes=episodes, seed=202)
    greedy = dc.evaluate_greedy(held_out, series, policy).agg(F.avg("avg_cost"), F.avg("reward")).first()
    rand_log = dc.random_action_log(held_out, seed=303)
    rand = dc.episode_table(dc.rewarded_steps(dc.costed_steps(rand_log, series))).agg(
        F.avg("avg_cost"), F.avg("reward")).first()
    rows = [(s["round"], s["n_transitions"], s["bellman_mse"], float(greedy[0]), float(greedy[1]),
             float(rand[0]), float(rand[1]), 100.0 * (dc.BASELINE_COST - float(greedy[0])) / dc.BASELINE_COST)
            for s in stats]
    return spark.createDataFrame(rows, "round int, n_transitions bigint, bellman_mse double, greedy_avg_cost double, "
                                       "greedy_reward double, random_avg_cost double, random_reward double, "
                                       "greedy_vs_baseline_pct double")


def seasonal_cost_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded scenario cost per series hour from seasonality, an AR(1) residual, rare spikes and noise."""
    return fe.seasonal_cost_series(_series(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-form feature row per series from its last 200 costs, for the first hour after the span."""
    return fc.serving_features(_series(spark, data_dir), alerts_plan.AS_OF)


def _recursive_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.recursive_forecast(_series(spark, data_dir), *_models(spark, data_dir), _scales(spark, data_dir),
                                 with_bands=True)


def forecast_request_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid forecast request answered with the model forecast, its bands and a budget summary."""
    prepare_session(spark)
    requests = va.validate_forecast_requests(read_table(spark, data_dir, "forecast_requests"))
    series = _series(spark, data_dir)
    paths = fc.bands_or_fixed(_recursive_bands(spark, data_dir))
    return fc.answer_forecast_requests(requests, paths, alerts_plan.budget_threshold(series))


def provider_compare_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model forecasts of both providers per series, compared over 48 hours."""
    paths = fc.recursive_forecast(_series(spark, data_dir), *_models(spark, data_dir), _scales(spark, data_dir))
    return rp.provider_comparison(paths, hours=48)
