"""Scaling and migration decisions: states, linear policies, episode replay, rewards and summaries.

A decision state encodes a cost, three forecasts, the clock and the provider
as eleven numbers. A policy scores four actions (scale up, scale down,
migrate to aws, migrate to azure) as a linear function of the state. Logged
episodes are replayed per episode with ``aggregate`` over their sorted steps
(an episode has at most 48), so replay stays in the JVM and never gathers more
than one episode in a task.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.calendar import TWO_PI, day_of_week, hour_of_day, load_factor
from hourwise.functions.draws import uniform
from hourwise.functions.numeric import round_half_away, unit_clip
from hourwise.operators import recursion
from hourwise.operators.windows import ordered
from hourwise.plans.cost_series import SPAN_HOURS, SPAN_START

ACTIONS = ("scale_up", "scale_down", "migrate_aws", "migrate_azure")
STATE_COLUMNS = ("cost_n", "forecast_1h_n", "forecast_3h_n", "forecast_6h_n", "load_factor_n", "hour_sin",
                 "hour_cos", "dow_sin", "dow_cos", "is_aws", "is_azure")
COST_SCALE, LOAD_SCALE = 6.0, 1.5
FORECAST_FLOOR = 0.05
# Scale changes: up x1.4 capped at 3.0, down x0.75 floored at 0.3.
SCALE_UP, SCALE_MAX, SCALE_DOWN, SCALE_MIN = 1.4, 3.0, 0.75, 0.3
# Hourly cost factor per provider in decisions; azure costs 10 % more.
PROVIDER_FACTOR = {"aws": 1.0, "azure": 1.10}
MIGRATION_PENALTY, RECENT_MIGRATION_STEPS = 2.0, 6
PROVIDER_BONUS, EFFICIENCY_BONUS, TERMINAL_BONUS = 0.05, 0.1, 1.0
EFFICIENT_SCALE = (0.4, 1.2)
EPISODE_STEPS, TERMINAL_WINDOW = 48, 12
BASELINE_COST = 1.10
GAMMA = 0.99
# Expected effect on scale of each action when estimating the cost after it.
ACTION_EFFECT = (1.40, 0.75, 1.0, 1.0)
REASONS = {
    "scale_up": "Forecast shows rising demand — scaling up resources proactively",
    "scale_down": "Forecast shows declining costs — scaling down to reduce spend",
    "migrate_aws": "AWS forecast is cheaper over the next 6 hours — migrating",
    "migrate_azure": "Azure forecast is cheaper over the next 6 hours — migrating",
}
FALLBACK_ACTION = "scale_down"
FALLBACK_REASON = "Reduce resource allocation to bring costs below budget."
HISTORY_HOURS = 200
SUCCESS_COST = 1.0


# ---- state and policy ---------------------------------------------------------------------------------------

def state_columns(cost: Column, f1: Column, f3: Column, f6: Column, ts: Column, provider: Column) -> dict:
    h = hour_of_day(ts)
    d = day_of_week(ts)
    return {
        "cost_n": unit_clip(cost, COST_SCALE),
        "forecast_1h_n": unit_clip(f1, COST_SCALE),
        "forecast_3h_n": unit_clip(f3, COST_SCALE),
        "forecast_6h_n": unit_clip(f6, COST_SCALE),
        "load_factor_n": unit_clip(load_factor(ts), LOAD_SCALE),
        "hour_sin": F.sin(F.lit(TWO_PI) * h / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(TWO_PI) * h / F.lit(24.0)),
        "dow_sin": F.sin(F.lit(TWO_PI) * d / F.lit(7.0)),
        "dow_cos": F.cos(F.lit(TWO_PI) * d / F.lit(7.0)),
        "is_aws": F.when(provider == "aws", 1.0).otherwise(0.0),
        "is_azure": F.when(provider == "azure", 1.0).otherwise(0.0),
    }


def decision_state(series: DataFrame, providers=("aws", "azure")) -> DataFrame:
    """Every series hour from 168 on, per provider, with weekly-lag forecasts 1, 3 and 6 hours ahead."""
    w = ordered(["series_id"], "hour")
    f = {k: F.greatest(F.lit(FORECAST_FLOOR), F.lag("cost", 168 - k).over(w)) for k in (1, 3, 6)}
    base = (series.select("series_id", "ts", "hour", "cost")
            .withColumns({"f1": f[1], "f3": f[3], "f6": f[6]})
            .where(F.col("hour") >= 168)
            .select("*", F.explode(F.array(*[F.lit(p) for p in providers])).alias("provider")))
    cols = state_columns(F.col("cost"), F.col("f1"), F.col("f3"), F.col("f6"), F.col("ts"), F.col("provider"))
    return base.select("series_id", "ts", "provider", *[c.alias(n) for n, c in cols.items()])


def newest_policy(weights: DataFrame) -> tuple[str | None, dict]:
    """The policy with the latest ``created_at`` as ``{action_id: {feature: weight}}`` (a few dozen numbers)."""
    top = weights.agg(F.max_by("policy_id", "created_at")).first()[0]
    if top is None:
        return None, {}
    rows = weights.where(F.col("policy_id") == top).select("action_id", "feature", "weight").distinct()
    if rows.count() > 10_000:
        raise ValueError("a linear policy has at most a few dozen weights")
    table: dict = {}
    for r in rows.collect():
        table.setdefault(int(r.action_id), {})[r.feature] = float(r.weight)
    return top, table


def q_columns(policy: dict, prefix: str = "") -> dict:
    """``q_<action>``: bias plus weighted state columns; missing weights count 0, unknown features are ignored."""
    out = {}
    for a, name in enumerate(ACTIONS):
        w = policy.get(a, {})
        q = F.lit(float(w.get("bias", 0.0)))
        for c in STATE_COLUMNS:
            if c in w:
                q = q + F.lit(w[c]) * F.col(prefix + c)
        out[f"q_{name}"] = q
    return out


def action_values(states: DataFrame, weights: DataFrame) -> DataFrame:
    policy_id, policy = newest_policy(weights)
    return states.select("series_id", "ts", "provider", F.lit(policy_id).alias("policy_id"),
                         *[c.alias(n) for n, c in q_columns(policy).items()])


def greedy_action(qs: list[Column]) -> Column:
    """Index of the highest value; the lowest index wins ties."""
    best = F.greatest(*qs)
    out = F.when(qs[0] == best, 0)
    for i, q in enumerate(qs[1:], start=1):
        out = out.when(q == best, i)
    return out


def action_name(action_id: Column) -> Column:
    return F.element_at(F.array(*[F.lit(a) for a in ACTIONS]), action_id + 1)


def select_action(values: DataFrame, epsilon: float = 0.0, seed: int = 11) -> DataFrame:
    qs = [F.col(f"q_{a}") for a in ACTIONS]
    act = greedy_action(qs)
    if epsilon > 0:
        explore = uniform(seed, F.lit("explore"), "series_id", "ts", "provider") < F.lit(epsilon)
        drawn = F.floor(uniform(seed, F.lit("action"), "series_id", "ts", "provider") * len(ACTIONS)).cast("int")
        act = F.when(explore, drawn).otherwise(act)
    return values.select("series_id", "ts", "provider", act.cast("int").alias("action_id"),
                         action_name(act).alias("action"))


# ---- replay of logged episodes ------------------------------------------------------------------------------

def series_lookup(series: DataFrame, span_hours: int = SPAN_HOURS) -> DataFrame:
    """Per series hour: cost, previous hour's cost, the mean of the next three hours (0 past the span)
    and the weekly-lag forecasts a decision at that hour reads."""
    w = ordered(["series_id"], "hour")
    nxt = [F.coalesce(F.lead("cost", k).over(w), F.lit(0.0)) for k in (1, 2, 3)]
    return series.select(
        "series_id", "ts", "hour", F.col("cost").alias("base_cost"),
        F.coalesce(F.lag("cost", 1).over(w), F.lit(0.0)).alias("prev_base"),
        ((nxt[0] + nxt[1] + nxt[2]) / F.lit(3.0)).alias("next3_mean"),
        *[F.greatest(F.lit(FORECAST_FLOOR), F.coalesce(F.lag("cost", 168 - k + 1).over(w), F.lit(0.0)))
          .alias(f"f{k}") for k in (1, 3, 6)])


def _factor(provider: Column) -> Column:
    return F.when(provider == "aws", F.lit(PROVIDER_FACTOR["aws"])).otherwise(F.lit(PROVIDER_FACTOR["azure"]))


def _replay_step(acc, x):
    a = x["action_id"]
    scale = acc["scale"]
    new_scale = (F.when(a == 0, F.least(scale * F.lit(SCALE_UP), F.lit(SCALE_MAX)))
                 .when(a == 1, F.greatest(scale * F.lit(SCALE_DOWN), F.lit(SCALE_MIN)))
                 .otherwise(scale))
    target = F.when(a == 2, F.lit("aws")).when(a == 3, F.lit("azure"))
    migrates = F.coalesce(target.isNotNull() & (target != acc["provider"]), F.lit(False))
    recent = acc["last_mig"].isNotNull() & ((x["step"] - acc["last_mig"]) < RECENT_MIGRATION_STEPS)
    penalty = F.when(migrates, F.lit(MIGRATION_PENALTY) * acc["prev"] * F.when(recent, 2.0).otherwise(1.0)) \
        .otherwise(F.lit(0.0))
    provider = F.when(migrates, target).otherwise(acc["provider"])
    last_mig = F.when(migrates, x["step"]).otherwise(acc["last_mig"])
    base = F.coalesce(x["base_cost"], F.lit(0.0))
    cost = base * new_scale * _factor(provider)
    row = F.struct(x["step"].alias("step"), new_scale.alias("scale"), provider.alias("provider"),
                   penalty.alias("penalty"), base.alias("base_cost"), cost.alias("cost"))
    return F.struct(new_scale.alias("scale"), provider.alias("provider"), last_mig.alias("last_mig"),
                    cost.alias("prev"), F.concat(acc["out"], F.array(row)).alias("out"))


COSTED_COLUMNS = ("episode_id", "step", "series_id", "ts", "action_id", "scale", "provider", "penalty", "base_cost",
                  "cost")


def costed_steps(actions: DataFrame, series: DataFrame) -> DataFrame:
    """Replays each episode's distinct steps in order against the unscaled series.

    Carries, beside the costing columns, the provider before each action and the
    next-three-hours mean and forecasts that rewards and states read.
    """
    extra = ["logged_at"] if "logged_at" in actions.columns else []
    steps = actions.select("series_id", "episode_id", "step", "ts", "start_provider", "action_id", *extra).distinct()
    look = series_lookup(series)
    joined = steps.join(look.drop("hour"), ["series_id", "ts"], "left")
    item = F.struct("step", "ts", "action_id", "base_cost", "prev_base", "start_provider")
    episodes = joined.groupBy("episode_id", "series_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    first = F.get(F.col("items"), 0)
    init = F.struct(F.lit(1.0).alias("scale"), first["start_provider"].alias("provider"),
                    F.lit(None).cast("int").alias("last_mig"),
                    F.coalesce(first["prev_base"], F.lit(0.0)).alias("prev"),
                    F.array().cast("array<struct<step:int,scale:double,provider:string,penalty:double,"
                                   "base_cost:double,cost:double>>").alias("out"))
    replayed = episodes.select("episode_id", "series_id",
                               F.aggregate("items", init, _replay_step)["out"].alias("out"))
    rows = replayed.select("episode_id", "series_id", F.explode("out").alias("r")).select(
        "episode_id", "series_id", "r.*")
    keep = joined.select("episode_id", "step", "ts", "action_id", "start_provider", "next3_mean", "f1", "f3", "f6",
                         "prev_base", *(["logged_at"] if "logged_at" in joined.columns else []))
    out = rows.join(keep, ["episode_id", "step"])
    w = Window.partitionBy("episode_id").orderBy("step")
    return out.withColumns({
        "provider_before": F.coalesce(F.lag("provider", 1).over(w), F.col("start_provider")),
        "prev_cost": F.coalesce(F.lag("cost", 1).over(w), F.col("prev_base"), F.lit(0.0))})


def action_log_costing(actions: DataFrame, series: DataFrame) -> DataFrame:
    return costed_steps(actions, series).select(*COSTED_COLUMNS)


def reward_columns(cost: Column, penalty: Column, provider: Column, scale: Column, m: Column) -> Column:
    bonus = F.when(((provider == "aws") & (m < F.lit(BASELINE_COST) * m))
                   | ((provider == "azure") & (F.lit(BASELINE_COST) * m < m)), PROVIDER_BONUS).otherwise(0.0)
    eff = F.when((cost < 1) & (scale >= EFFICIENT_SCALE[0]) & (scale <= EFFICIENT_SCALE[1]), EFFICIENCY_BONUS) \
        .otherwise(0.0)
    return -unit_clip(cost, COST_SCALE) - unit_clip(penalty, COST_SCALE) + bonus + eff


def rewarded_steps(costed: DataFrame) -> DataFrame:
    """Adds ``reward`` and ``done``; the terminal bonus needs the mean cost of steps 37..48 below 1."""
    w = Window.partitionBy("episode_id").orderBy("step").rangeBetween(-(TERMINAL_WINDOW - 1), 0)
    done = F.col("step") >= EPISODE_STEPS
    terminal = F.when(done & (F.avg("cost").over(w) < SUCCESS_COST), TERMINAL_BONUS).otherwise(0.0)
    base = reward_columns(F.col("cost"), F.col("penalty"), F.col("provider"), F.col("scale"), F.col("next3_mean"))
    return costed.withColumns({"done": done, "reward": base + terminal})


def decision_rewards(costed: DataFrame) -> DataFrame:
    return rewarded_steps(costed).select("episode_id", "step", "reward", "done")


def backtest_summary(costed: DataFrame) -> DataFrame:
    c4 = round_half_away("cost", 4).cast("decimal(24,4)")
    agg = costed.groupBy("episode_id", "series_id").agg(
        F.count("*").alias("n"), F.sum(c4).alias("_sum"), F.max_by("provider", "step").alias("final_provider"),
        *[F.count_if(F.col("action_id") == i).alias(f"n_{a}") for i, a in enumerate(ACTIONS)])
    baseline = F.round(F.col("n").cast("decimal(24,4)") * F.lit(BASELINE_COST).cast("decimal(4,2)"), 2)
    total = F.round("_sum", 2)
    saving = F.round(baseline - total, 2)
    return agg.select(
        "episode_id", "series_id", F.col("n").cast("int").alias("hours"), total.cast("double").alias("total_cost"),
        F.round(F.col("_sum") / F.col("n"), 4).cast("double").alias("avg_cost"),
        baseline.cast("double").alias("baseline_cost"), saving.cast("double").alias("cost_saving"),
        F.round(saving / baseline * F.lit(100), 1).cast("double").alias("cost_saving_pct"), "final_provider",
        *[F.col(f"n_{a}").cast("bigint").alias(f"n_{a}") for a in ACTIONS])


def episode_table(rewarded: DataFrame) -> DataFrame:
    return rewarded.groupBy("series_id", "episode_id").agg(F.sum("reward").alias("reward"),
                                                           F.avg("cost").alias("avg_cost"))


def policy_evaluation(rewarded: DataFrame) -> DataFrame:
    eps = episode_table(rewarded).groupBy("series_id").agg(
        F.count("*").alias("n_episodes"), F.avg("reward").alias("reward_mean"),
        F.stddev_pop("reward").alias("reward_std"), F.avg("avg_cost").alias("cost_mean"),
        F.stddev_pop("avg_cost").alias("cost_std"))
    def pct(cond):
        return F.lit(100.0) * F.avg(F.when(cond, 1.0).otherwise(0.0))

    shares = rewarded.groupBy("series_id").agg(
        *[pct(F.col("action_id") == i).alias(f"share_{a}") for i, a in enumerate(ACTIONS)],
        pct(F.col("provider_before") == "aws").alias("aws_share"),
        pct(F.col("provider_before") == "azure").alias("azure_share"))
    return (eps.join(shares, "series_id")
            .withColumn("vs_baseline_pct", (F.lit(BASELINE_COST) - F.col("cost_mean")) / F.lit(BASELINE_COST)
                        * F.lit(100.0))
            .select("series_id", F.col("n_episodes").cast("bigint"), "reward_mean", "reward_std", "cost_mean",
                    "cost_std", "vs_baseline_pct", *[f"share_{a}" for a in ACTIONS], "aws_share", "azure_share"))


def learning_curves(rewarded: DataFrame) -> DataFrame:
    eps = episode_table(rewarded)
    w = Window.partitionBy("series_id").orderBy("episode_id")
    k = F.row_number().over(w)
    eps = eps.withColumn("k", k.cast("int")).withColumn("_ok", F.when(F.col("avg_cost") < SUCCESS_COST, 1.0)
                                                        .otherwise(0.0))
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    last20, last50 = w.rowsBetween(-19, 0), w.rowsBetween(-49, 0)
    block = (F.col("k") % 50) == 0
    return eps.select(
        "series_id", "k", "episode_id", "reward", "avg_cost",
        (F.lit(100.0) * F.sum("_ok").over(run) / F.col("k")).alias("success_rate"),
        F.when(F.col("k") >= 20, F.avg("reward").over(last20)).alias("reward_ma20"),
        F.when(block, F.avg("reward").over(last50)).alias("block_mean_reward"),
        F.when(block, F.avg("avg_cost").over(last50)).alias("block_mean_cost"),
        F.greatest(F.lit(0.05), F.pow(F.lit(0.997), F.col("k"))).alias("epsilon"))


# ---- episodes, alerts and requests ----------------------------------------------------------------------

def episode_windows(series: DataFrame, episodes: int = 10, seed: int = 7, span_start: str = SPAN_START,
                    span_hours: int = SPAN_HOURS, history: int = HISTORY_HOURS,
                    steps: int = EPISODE_STEPS) -> DataFrame:
    """Seeded 48-hour episodes per series, each preceded by ``history`` hours inside the span."""
    first, last = history, span_hours - steps
    ids = series.select("series_id").distinct()
    eps = ids.select("series_id", F.explode(F.sequence(F.lit(1), F.lit(episodes))).alias("episode_no"))
    eps = eps.select(
        "series_id", "episode_no",
        (F.lit(first) + F.floor(uniform(seed, F.lit("start"), "series_id", "episode_no")
                                * F.lit(last - first + 1))).cast("bigint").alias("_s"),
        F.when(uniform(seed, F.lit("provider"), "series_id", "episode_no") < 0.5, "aws").otherwise("azure")
        .alias("start_provider"))
    origin = F.unix_seconds(F.lit(span_start).cast("timestamp"))
    rows = eps.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    return rows.select(
        "series_id", F.col("episode_no").cast("int"), F.col("step").cast("int"),
        F.timestamp_seconds(origin + (F.col("_s") + F.col("step") - 1) * 3600).alias("ts"),
        F.timestamp_seconds(origin + (F.col("_s") - history) * 3600).alias("history_start"),
        "start_provider", F.lit(1.0).alias("scale"))


def recommendation_columns(action_id: Column) -> dict:
    name = action_name(action_id)
    reason = F.when(name == "scale_up", REASONS["scale_up"])
    for a in ACTIONS[1:]:
        reason = reason.when(name == a, REASONS[a])
    return {"rl_action": name, "rl_reasoning": reason}


def alert_actions(alerts: DataFrame, forecast: DataFrame, weights: DataFrame, as_of: str) -> DataFrame:
    """Each alert with the newest policy's action for its state at ``as_of``, or the fixed fallback."""
    policy_id, policy = newest_policy(weights)
    if policy_id is None:
        return alerts.select("series_id", "id", "provider", "hour_ahead", F.lit(FALLBACK_ACTION).alias("rl_action"),
                             F.lit(FALLBACK_REASON).alias("rl_reasoning"))
    f = (forecast.where((F.col("provider") == "aws") & F.col("hour_ahead").isin(1, 3, 6)).groupBy("series_id")
         .agg(*[F.max(F.when(F.col("hour_ahead") == k, F.col("predicted_cost"))).alias(f"f{k}") for k in (1, 3, 6)]))
    rows = alerts.join(f, "series_id", "left")
    st = state_columns(F.col("predicted_cost"), F.col("f1"), F.col("f3"), F.col("f6"),
                       F.lit(as_of).cast("timestamp"), F.col("provider"))
    rows = rows.withColumns(st)
    qs = q_columns(policy)
    act = greedy_action(list(qs.values()))
    rec = recommendation_columns(act)
    return rows.select("series_id", "id", "provider", "hour_ahead", rec["rl_action"].alias("rl_action"),
                       F.coalesce(rec["rl_reasoning"], F.lit(FALLBACK_REASON)).alias("rl_reasoning"))


def _request_hours(requests: DataFrame, offsets: Column) -> DataFrame:
    s = F.date_trunc("hour", "requested_at")
    return requests.select("*", s.alias("_s"), F.explode(offsets).alias("_k")).withColumn(
        "_at", F.col("_s") + F.make_interval(hours=F.col("_k").cast("int")))


def action_recommendations(requests: DataFrame, series: DataFrame, weights: DataFrame) -> DataFrame:
    """One answer per valid recommendation request: action, reasoning, expected cost after it and saving."""
    policy_id, policy = newest_policy(weights)
    valid = requests.where((F.col("kind") == "recommend") & F.col("error").isNull())
    look = _request_hours(valid.select("request_id", "series_id", "requested_at"),
                          F.array(*[F.lit(k - 168) for k in (1, 3, 6)]))
    look = look.join(series.select("series_id", F.col("ts").alias("_at"), "cost"), ["series_id", "_at"], "left")
    fs = look.groupBy("request_id").agg(*[
        F.max(F.when(F.col("_k") == k - 168, F.greatest(F.lit(FORECAST_FLOOR), F.coalesce("cost", F.lit(0.0)))))
        .alias(f"f{k}") for k in (1, 3, 6)])
    rows = valid.join(fs, "request_id")
    ts1 = F.date_trunc("hour", "requested_at") + F.expr("INTERVAL 1 HOUR")
    rows = rows.withColumns(state_columns(F.col("current_cost"), F.col("f1"), F.col("f3"), F.col("f6"), ts1,
                                          F.col("provider")))
    act = greedy_action(list(q_columns(policy).values()))
    effect = F.element_at(F.array(*[F.lit(e) for e in ACTION_EFFECT]), act + 1)
    after = F.col("f1") * F.col("scale_factor") * effect
    rec = recommendation_columns(act)
    return rows.select(
        "request_id", "series_id", rec["rl_action"].alias("action"), act.cast("int").alias("action_id"),
        rec["rl_reasoning"].alias("reasoning"), round_half_away("f1", 4).alias("forecast_1h"),
        round_half_away(F.greatest(after, F.lit(FORECAST_FLOOR)), 4).alias("estimated_cost_after"),
        round_half_away(F.lit(100.0) * (F.col("current_cost") - after) / F.col("current_cost"), 1)
        .alias("cost_saving_pct"))


# ---- step-by-step simulation of a policy ------------------------------------------------------------------

SIM_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("step", T.IntegerType()),
    T.StructField("ts", T.TimestampType()), T.StructField("action", T.StringType()),
    T.StructField("cost", T.DoubleType()), T.StructField("provider", T.StringType()),
    T.StructField("scale_factor", T.DoubleType()), T.StructField("reward", T.DoubleType())])
SIM_BEFORE = 168
SIM_AFTER = EPISODE_STEPS + 3


def policy_matrix(policy: dict) -> np.ndarray:
    """(4, 12) weights: bias then the eleven state columns."""
    w = np.zeros((len(ACTIONS), len(STATE_COLUMNS) + 1))
    for a in range(len(ACTIONS)):
        row = policy.get(a, {})
        w[a, 0] = row.get("bias", 0.0)
        for j, c in enumerate(STATE_COLUMNS):
            w[a, j + 1] = row.get(c, 0.0)
    return w


def state_matrix(cost, f1, f3, f6, epoch, is_aws) -> np.ndarray:
    hour, dow, _ = recursion.calendar_parts(epoch)
    lf = recursion.load_factor_np(epoch)
    def n(x):
        return np.clip(x / COST_SCALE, 0, 1)

    return np.column_stack([
        np.ones(len(cost)), n(cost), n(f1), n(f3), n(f6), np.clip(lf / LOAD_SCALE, 0, 1),
        np.sin(2 * math.pi * hour / 24), np.cos(2 * math.pi * hour / 24),
        np.sin(2 * math.pi * dow / 7), np.cos(2 * math.pi * dow / 7), is_aws, 1.0 - is_aws])


def simulate_batches(weights: np.ndarray):
    """``mapInPandas`` body: runs each request's greedy episode, vectorised across the batch's requests."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            b = np.stack([np.asarray(v, dtype=float) for v in pdf["b"]])  # offsets -168 .. H+3 from s
            hours = pdf["hours"].to_numpy().astype(int)
            start = (pd.to_datetime(pdf["_s"], utc=True) - pd.Timestamp(0, tz="UTC")).dt.total_seconds().to_numpy()
            is_aws = (pdf["provider"].to_numpy() == "aws").astype(float)
            scale = np.ones(n)
            last_mig = np.full(n, -10**6)
            prev = b[:, SIM_BEFORE]
            costs = []
            out = []
            steps = int(hours.max())
            for j in range(1, steps + 1):
                at = SIM_BEFORE + j
                f = {k: np.maximum(FORECAST_FLOOR, b[:, at + (k - 1) - 168]) for k in (1, 3, 6)}
                x = state_matrix(prev, f[1], f[3], f[6], start + (j - 1) * 3600.0, is_aws)
                q = x @ weights.T
                act = np.argmax(q, axis=1)
                scale = np.where(act == 0, np.minimum(scale * SCALE_UP, SCALE_MAX),
                                 np.where(act == 1, np.maximum(scale * SCALE_DOWN, SCALE_MIN), scale))
                target_aws = np.where(act == 2, 1.0, np.where(act == 3, 0.0, np.nan))
                migrates = ~np.isnan(target_aws) & (target_aws != is_aws)
                recent = (j - last_mig) < RECENT_MIGRATION_STEPS
                penalty = np.where(migrates, MIGRATION_PENALTY * prev * np.where(recent, 2.0, 1.0), 0.0)
                is_aws = np.where(migrates, target_aws, is_aws)
                last_mig = np.where(migrates, j, last_mig)
                factor = np.where(is_aws == 1.0, PROVIDER_FACTOR["aws"], PROVIDER_FACTOR["azure"])
                cost = b[:, at] * scale * factor
                m = (b[:, at + 1] + b[:, at + 2] + b[:, at + 3]) / 3.0
                bonus = np.where(((is_aws == 1.0) & (m < BASELINE_COST * m)) | ((is_aws == 0.0) & (BASELINE_COST * m < m)),
                                 PROVIDER_BONUS, 0.0)
                eff = np.where((cost < 1) & (scale >= EFFICIENT_SCALE[0]) & (scale <= EFFICIENT_SCALE[1]),
                               EFFICIENCY_BONUS, 0.0)
                reward = -np.clip(cost / COST_SCALE, 0, 1) - np.clip(penalty / COST_SCALE, 0, 1) + bonus + eff
                costs.append(cost)
                if j == EPISODE_STEPS:
                    tail = np.mean(np.stack(costs[-TERMINAL_WINDOW:]), axis=0)
                    reward = reward + np.where(tail < SUCCESS_COST, TERMINAL_BONUS, 0.0)
                live = j <= hours
                out.append(pd.DataFrame({
                    "request_id": pdf["request_id"].to_numpy()[live], "step": np.int32(j),
                    "ts": pd.to_datetime(start[live] + j * 3600.0, unit="s", utc=True),
                    "action": np.array(ACTIONS, dtype=object)[act[live]],
                    "cost": np.round(cost[live], 4), "provider": np.where(is_aws[live] == 1.0, "aws", "azure"),
                    "scale_factor": np.round(scale[live], 3), "reward": np.round(reward[live], 4)}))
                prev = cost
            yield pd.concat(out, ignore_index=True)
    return run


def _with_hours_around(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Adds ``b``, the costs from ``SIM_BEFORE`` hours before to ``SIM_AFTER`` hours after the request; 0 outside the series.

    A series has one row per hour, so its costs make one array of bounded length. Each request meets it
    once and takes its slice.
    """
    packed = series.groupBy("series_id").agg(
        F.min("ts").alias("_first"), F.array_sort(F.collect_list(F.struct("ts", "cost")))["cost"].alias("_costs"))
    start = F.date_trunc("hour", "requested_at")
    at = F.floor((F.unix_seconds(start) - F.unix_seconds("_first")) / F.lit(3600)).cast("int")
    hours = F.transform(F.sequence(F.lit(-SIM_BEFORE), F.lit(SIM_AFTER)),
                        lambda k: F.coalesce(F.get("_costs", F.col("_at") + k), F.lit(0.0)))
    return (requests.join(packed, "series_id", "left").withColumns({"_s": start, "_at": at})
            .select("request_id", "_s", "provider", "hours", hours.alias("b")))


def policy_simulation(requests: DataFrame, series: DataFrame, weights: DataFrame) -> DataFrame:
    """Each valid simulation request run hour by hour under the newest policy."""
    _, policy = newest_policy(weights)
    w = policy_matrix(policy)
    valid = requests.where((F.col("kind") == "simulate") & F.col("error").isNull()).select(
        "request_id", "series_id", "requested_at", "provider", "hours")
    return _with_hours_around(valid, series).mapInPandas(simulate_batches(w), SIM_SCHEMA)


# ---- learning a policy from transitions -------------------------------------------------------------------

FIT_ROUNDS = 5
RIDGE = 1e-3


def step_state(prefix: str = "") -> Column:
    """The state a logged step's action was taken in: previous cost, forecasts, the hour before, provider."""
    cols = state_columns(F.col("prev_cost"), F.col("f1"), F.col("f3"), F.col("f6"),
                         F.col("ts") - F.expr("INTERVAL 1 HOUR"), F.col("provider_before"))
    return F.array(*[cols[c] for c in STATE_COLUMNS])


def q_of_array(policy: dict, state: Column) -> list[Column]:
    out = []
    for a in range(len(ACTIONS)):
        w = policy.get(a, {})
        q = F.lit(float(w.get("bias", 0.0)))
        for j, c in enumerate(STATE_COLUMNS):
            if w.get(c):
                q = q + F.lit(float(w[c])) * F.element_at(state, j + 1)
        out.append(q)
    return out


def transition_table(rewarded: DataFrame) -> DataFrame:
    """``state, action_id, reward, next_state, done`` per logged step; ``next_state`` is null at an episode's end."""
    w = Window.partitionBy("episode_id").orderBy("step")
    with_state = rewarded.withColumn("state", step_state())
    cols = ["series_id", "episode_id", "step", "state", "action_id", "reward",
            F.lead("state", 1).over(w).alias("next_state"), "done"]
    return with_state.select(*cols)


def bellman_targets(trans: DataFrame, policy: dict, gamma: float = GAMMA) -> DataFrame:
    qs = q_of_array(policy, F.col("next_state"))
    boot = F.when(F.col("next_state").isNull() | F.col("done"), F.lit(0.0)).otherwise(F.greatest(*qs))
    return trans.withColumn("target", F.col("reward") + F.lit(gamma) * boot)


def transition_targets(rewarded: DataFrame, weights: DataFrame) -> DataFrame:
    _, policy = newest_policy(weights)
    trans = transition_table(rewarded)
    return bellman_targets(trans, policy).select("series_id", "episode_id", "step", "state", "action_id", "reward",
                                                 "next_state", "done", "target")


def _normal_equations(targets: DataFrame):
    """Per action: sums of x x^T and x y with x = [1, state], from one grouped aggregation."""
    k = len(STATE_COLUMNS) + 1
    x = [F.lit(1.0)] + [F.element_at("state", j + 1) for j in range(len(STATE_COLUMNS))]
    aggs = [F.count("*").alias("n")]
    for i in range(k):
        aggs.append(F.sum(x[i] * F.col("target")).alias(f"b{i}"))
        for j in range(i, k):
            aggs.append(F.sum(x[i] * x[j]).alias(f"a{i}_{j}"))
    rows = targets.groupBy("action_id").agg(*aggs).collect()
    out = {}
    for r in rows:
        a = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                a[i, j] = a[j, i] = r[f"a{i}_{j}"]
        out[int(r["action_id"])] = (a, np.array([r[f"b{i}"] for i in range(k)]), r["n"])
    return out


def fit_policy(trans: DataFrame, initial: dict, rounds: int = FIT_ROUNDS, gamma: float = GAMMA,
               ridge: float = RIDGE, store: str | None = None):
    """Fitted Q-iteration with one linear model per action; returns (policy, per-round statistics).

    The transition table is checkpointed once; each round recomputes the Bellman
    targets from it with the previous round's weights (literals in the plan), solves
    the per-action least squares from one aggregation, and, with ``store``, writes the
    round's weights there.
    """
    trans = trans.select("state", "action_id", "reward", "next_state", "done").checkpoint()
    policy, stats = initial, []
    features = ["bias", *STATE_COLUMNS]
    for k in range(rounds):
        targets = bellman_targets(trans, policy, gamma)
        eqs = _normal_equations(targets)
        new = {}
        for a in range(len(ACTIONS)):
            if a not in eqs:
                new[a] = dict(policy.get(a, {}))
                continue
            mat, vec, _ = eqs[a]
            w = np.linalg.solve(mat + ridge * np.eye(len(vec)), vec)
            new[a] = {f: float(v) for f, v in zip(features, w)}
        fitted = F.element_at(F.array(*q_of_array(new, F.col("state"))), F.col("action_id") + 1)
        mse = targets.agg(F.avg((fitted - F.col("target")) ** 2)).first()[0]
        stats.append({"round": k + 1, "n_transitions": int(sum(e[2] for e in eqs.values())), "bellman_mse": mse})
        policy = new
        if store:
            policy_rows(trans.sparkSession, policy, f"fitted_round_{k + 1}").write.mode("overwrite").parquet(
                os.path.join(store, f"round={k + 1}"))
    return policy, stats


def policy_rows(spark, policy: dict, policy_id: str, version: str | None = None) -> DataFrame:
    from datetime import datetime, timezone
    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    version = version or now.strftime("%Y%m%d_%H%M%S")
    rows = [(policy_id, version, now, a, f, float(w)) for a, ws in sorted(policy.items()) for f, w in sorted(ws.items())]
    return spark.createDataFrame(rows, "policy_id string, version string, created_at timestamp, action_id int, "
                                       "feature string, weight double")


def random_action_log(episodes: DataFrame, seed: int = 23) -> DataFrame:
    """A uniformly random action per episode step, shaped like the logged scaling actions."""
    return episodes.select(
        "series_id", F.xxhash64(F.lit(seed), "series_id", "episode_no").alias("episode_id"), "step", "ts",
        "start_provider", F.floor(uniform(seed, "series_id", "episode_no", "step") * len(ACTIONS)).cast("int")
        .alias("action_id"), F.col("ts").alias("logged_at"))


def evaluate_greedy(episodes: DataFrame, series: DataFrame, policy: dict) -> DataFrame:
    """Per episode: mean cost and total reward when the policy acts greedily from the episode start."""
    starts = (episodes.groupBy("series_id", "episode_no", "start_provider")
              .agg(F.min("ts").alias("first_ts"))
              .select(F.xxhash64("series_id", "episode_no").alias("request_id"), "series_id",
                      (F.col("first_ts") - F.expr("INTERVAL 1 HOUR")).alias("requested_at"),
                      F.col("start_provider").alias("provider"), F.lit(EPISODE_STEPS).alias("hours")))
    steps = _with_hours_around(starts, series).mapInPandas(simulate_batches(policy_matrix(policy)), SIM_SCHEMA)
    return steps.groupBy("request_id").agg(F.avg("cost").alias("avg_cost"), F.sum("reward").alias("reward"))


def _decision_state_sql() -> str:
    from hourwise.plans.features import LOAD_FACTOR_EXPR_SQL
    utc = "(ts AT TIME ZONE 'UTC')"
    h, d = f"hour({utc})", f"(isodow({utc}) - 1)"

    def n(x):
        return f"least(greatest(({x}) / 6.0, 0), 1)"
    return f"""
SELECT series_id, ts, provider, {n('cost')} AS cost_n, {n('greatest(0.05, l1)')} AS forecast_1h_n,
       {n('greatest(0.05, l3)')} AS forecast_3h_n, {n('greatest(0.05, l6)')} AS forecast_6h_n,
       least(greatest({LOAD_FACTOR_EXPR_SQL} / 1.5, 0), 1) AS load_factor_n,
       sin(2 * pi() * {h} / 24) AS hour_sin, cos(2 * pi() * {h} / 24) AS hour_cos,
       sin(2 * pi() * {d} / 7) AS dow_sin, cos(2 * pi() * {d} / 7) AS dow_cos,
       CASE WHEN provider = 'aws' THEN 1.0 ELSE 0.0 END AS is_aws,
       CASE WHEN provider = 'azure' THEN 1.0 ELSE 0.0 END AS is_azure
FROM (SELECT *, lag(cost, 167) OVER w AS l1, lag(cost, 165) OVER w AS l3, lag(cost, 162) OVER w AS l6
      FROM cost_series WINDOW w AS (PARTITION BY series_id ORDER BY hour)) s, (VALUES ('aws'), ('azure')) p(provider)
WHERE hour >= 168
"""


# DuckDB statement over a ``cost_series`` view of the hourly series.
DECISION_STATE_SQL = _decision_state_sql()


# Replay of logged episodes as a recursive DuckDB statement over ``cost_series`` and ``scaling_actions``.
_REPLAY_STEP_SQL = """
       CASE a.action_id WHEN 0 THEN least({scale} * 1.4::DOUBLE, 3.0::DOUBLE) WHEN 1 THEN greatest({scale} * 0.75::DOUBLE, 0.3::DOUBLE)
            ELSE {scale} END AS scale,
       CASE WHEN a.action_id IN (2, 3) AND (CASE a.action_id WHEN 2 THEN 'aws' ELSE 'azure' END) <> {provider}
            THEN CASE a.action_id WHEN 2 THEN 'aws' ELSE 'azure' END ELSE {provider} END AS provider,
       CASE WHEN a.action_id IN (2, 3) AND (CASE a.action_id WHEN 2 THEN 'aws' ELSE 'azure' END) <> {provider}
            THEN 2.0::DOUBLE * {prev} * (CASE WHEN {last} IS NOT NULL AND a.step - {last} < 6 THEN 2.0::DOUBLE ELSE 1.0::DOUBLE END)
            ELSE 0.0::DOUBLE END AS penalty,
       CASE WHEN a.action_id IN (2, 3) AND (CASE a.action_id WHEN 2 THEN 'aws' ELSE 'azure' END) <> {provider}
            THEN a.step ELSE {last} END AS last_mig,
       a.b * (CASE a.action_id WHEN 0 THEN least({scale} * 1.4::DOUBLE, 3.0::DOUBLE) WHEN 1 THEN greatest({scale} * 0.75::DOUBLE, 0.3::DOUBLE)
                  ELSE {scale} END)
           * (CASE WHEN (CASE WHEN a.action_id IN (2, 3)
                              AND (CASE a.action_id WHEN 2 THEN 'aws' ELSE 'azure' END) <> {provider}
                              THEN CASE a.action_id WHEN 2 THEN 'aws' ELSE 'azure' END ELSE {provider} END) = 'aws'
                   THEN 1.0::DOUBLE ELSE 1.1::DOUBLE END) AS cost"""

ACTION_LOG_COSTING_SQL = f"""
WITH RECURSIVE st AS (
  SELECT DISTINCT series_id, episode_id, step, ts, start_provider, action_id FROM scaling_actions
), a AS (
  SELECT st.*, row_number() OVER (PARTITION BY episode_id ORDER BY step) AS k,
         coalesce(cs.cost, 0.0) AS b, coalesce(cp.cost, 0.0) AS pb
  FROM st LEFT JOIN cost_series cs ON cs.series_id = st.series_id AND cs.ts = st.ts
          LEFT JOIN cost_series cp ON cp.series_id = st.series_id AND cp.ts = st.ts - INTERVAL 1 HOUR
), r AS (
  SELECT a.episode_id, a.k, a.step, a.series_id, a.ts, a.action_id, a.b AS base_cost,
         {_REPLAY_STEP_SQL.format(scale='1.0::DOUBLE', provider='a.start_provider', prev='a.pb', last='CAST(NULL AS INTEGER)')}
  FROM a WHERE a.k = 1
  UNION ALL
  SELECT a.episode_id, a.k, a.step, a.series_id, a.ts, a.action_id, a.b AS base_cost,
         {_REPLAY_STEP_SQL.format(scale='r.scale', provider='r.provider', prev='r.cost', last='r.last_mig')}
  FROM r JOIN a ON a.episode_id = r.episode_id AND a.k = r.k + 1
), costed AS (SELECT * FROM r)
SELECT episode_id, step, series_id, ts, action_id, scale, provider, penalty, base_cost, cost FROM costed
"""

BACKTEST_SUMMARY_SQL = f"""
WITH c AS ({ACTION_LOG_COSTING_SQL}),
e AS (
  SELECT episode_id, series_id, count(*) AS n, sum(CAST(round(cost, 4) AS DECIMAL(24,4))) AS s,
         arg_max(provider, step) AS final_provider,
         count(*) FILTER (action_id = 0) AS n_scale_up, count(*) FILTER (action_id = 1) AS n_scale_down,
         count(*) FILTER (action_id = 2) AS n_migrate_aws, count(*) FILTER (action_id = 3) AS n_migrate_azure
  FROM c GROUP BY episode_id, series_id
)
SELECT episode_id, series_id, CAST(n AS INTEGER) AS hours, CAST(round(s, 2) AS DOUBLE) AS total_cost,
       CAST(round(s / n, 4) AS DOUBLE) AS avg_cost, CAST(round(n * 1.10, 2) AS DOUBLE) AS baseline_cost,
       CAST(round(round(n * 1.10, 2) - round(s, 2), 2) AS DOUBLE) AS cost_saving,
       CAST(round(round(round(n * 1.10, 2) - round(s, 2), 2) / round(n * 1.10, 2) * 100, 1) AS DOUBLE)
         AS cost_saving_pct,
       final_provider, n_scale_up, n_scale_down, n_migrate_aws, n_migrate_azure
FROM e
"""

_REWARDED_SQL = f"""
WITH c AS ({ACTION_LOG_COSTING_SQL}),
m AS (
  SELECT series_id, ts, (coalesce(lead(cost, 1) OVER w, 0) + coalesce(lead(cost, 2) OVER w, 0)
                         + coalesce(lead(cost, 3) OVER w, 0)) / 3.0 AS m
  FROM cost_series WINDOW w AS (PARTITION BY series_id ORDER BY hour)
), x AS (
  SELECT c.*, m.m,
         avg(cost) OVER (PARTITION BY episode_id ORDER BY step RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS tail
  FROM c LEFT JOIN m ON m.series_id = c.series_id AND m.ts = c.ts
)
SELECT episode_id, step,
       - least(greatest(cost / 6.0, 0), 1) - least(greatest(penalty / 6.0, 0), 1)
       + CASE WHEN (provider = 'aws' AND m < 1.1 * m) OR (provider = 'azure' AND 1.1 * m < m) THEN 0.05 ELSE 0 END
       + CASE WHEN cost < 1 AND scale >= 0.4 AND scale <= 1.2 THEN 0.1 ELSE 0 END
       + CASE WHEN step >= 48 AND tail < 1 THEN 1.0 ELSE 0 END AS reward,
       step >= 48 AS done,
       series_id, cost, action_id, provider,
       coalesce(lag(provider) OVER (PARTITION BY episode_id ORDER BY step), (SELECT any_value(start_provider)
         FROM scaling_actions s WHERE s.episode_id = x.episode_id)) AS provider_before
FROM x
"""

DECISION_REWARDS_SQL = f"SELECT episode_id, step, reward, done FROM ({_REWARDED_SQL})"

LEARNING_CURVES_SQL = f"""
WITH r AS ({_REWARDED_SQL}),
e AS (SELECT series_id, episode_id, sum(reward) AS reward, avg(cost) AS avg_cost FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY episode_id) AS k FROM e)
SELECT series_id, CAST(k AS INTEGER) AS k, episode_id, reward, avg_cost,
       100.0 * sum(CASE WHEN avg_cost < 1 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY series_id ORDER BY k
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / k AS success_rate,
       CASE WHEN k >= 20 THEN avg(reward) OVER (PARTITION BY series_id ORDER BY k ROWS BETWEEN 19 PRECEDING AND
         CURRENT ROW) END AS reward_ma20,
       CASE WHEN k % 50 = 0 THEN avg(reward) OVER (PARTITION BY series_id ORDER BY k ROWS BETWEEN 49 PRECEDING AND
         CURRENT ROW) END AS block_mean_reward,
       CASE WHEN k % 50 = 0 THEN avg(avg_cost) OVER (PARTITION BY series_id ORDER BY k ROWS BETWEEN 49 PRECEDING AND
         CURRENT ROW) END AS block_mean_cost,
       greatest(0.05, pow(0.997, k)) AS epsilon
FROM k
"""

POLICY_EVALUATION_SQL = f"""
WITH r AS ({_REWARDED_SQL}),
e AS (SELECT series_id, episode_id, sum(reward) AS reward, avg(cost) AS avg_cost FROM r GROUP BY ALL),
a AS (SELECT series_id, count(*) AS n_episodes, avg(reward) AS reward_mean, stddev_pop(reward) AS reward_std,
             avg(avg_cost) AS cost_mean, stddev_pop(avg_cost) AS cost_std FROM e GROUP BY series_id),
s AS (SELECT series_id, 100.0 * avg(CASE WHEN action_id = 0 THEN 1.0 ELSE 0.0 END) AS share_scale_up,
             100.0 * avg(CASE WHEN action_id = 1 THEN 1.0 ELSE 0.0 END) AS share_scale_down,
             100.0 * avg(CASE WHEN action_id = 2 THEN 1.0 ELSE 0.0 END) AS share_migrate_aws,
             100.0 * avg(CASE WHEN action_id = 3 THEN 1.0 ELSE 0.0 END) AS share_migrate_azure,
             100.0 * avg(CASE WHEN provider_before = 'aws' THEN 1.0 ELSE 0.0 END) AS aws_share,
             100.0 * avg(CASE WHEN provider_before = 'azure' THEN 1.0 ELSE 0.0 END) AS azure_share
      FROM r GROUP BY series_id)
SELECT a.series_id, n_episodes, reward_mean, reward_std, cost_mean, cost_std,
       (1.10 - cost_mean) / 1.10 * 100.0 AS vs_baseline_pct, share_scale_up, share_scale_down, share_migrate_aws,
       share_migrate_azure, aws_share, azure_share
FROM a JOIN s USING (series_id)
"""


def _action_values_sql() -> str:
    feats = ["bias", *STATE_COLUMNS]
    pivot = ", ".join(f"coalesce(max(weight) FILTER (feature = '{f}'), 0.0) AS w_{f}" for f in feats)
    q = " + ".join(["w_bias"] + [f"w_{c} * st.{c}" for c in STATE_COLUMNS])
    qs = ", ".join(f"coalesce((SELECT {q} FROM wp WHERE wp.action_id = {a}), 0.0) AS q_{name}"
                   for a, name in enumerate(ACTIONS))
    return f"""
WITH st AS ({DECISION_STATE_SQL}),
pol AS (SELECT arg_max(policy_id, created_at) AS pid FROM policy_weights),
wp AS (SELECT action_id, {pivot}
       FROM (SELECT DISTINCT action_id, feature, weight FROM policy_weights
             WHERE policy_id = (SELECT pid FROM pol)) GROUP BY action_id)
SELECT st.series_id, st.ts, st.provider, (SELECT pid FROM pol) AS policy_id, {qs}
FROM st
"""


ACTION_VALUES_SQL = _action_values_sql()

SELECT_ACTION_SQL = f"""
WITH v AS ({ACTION_VALUES_SQL}),
b AS (SELECT *, greatest(q_scale_up, q_scale_down, q_migrate_aws, q_migrate_azure) AS best FROM v),
a AS (SELECT series_id, ts, provider,
             CAST(CASE WHEN q_scale_up = best THEN 0 WHEN q_scale_down = best THEN 1
                       WHEN q_migrate_aws = best THEN 2 ELSE 3 END AS INTEGER) AS action_id FROM b)
SELECT series_id, ts, provider, action_id,
       ['scale_up', 'scale_down', 'migrate_aws', 'migrate_azure'][action_id + 1] AS action
FROM a
"""


def _alert_actions_sql() -> str:
    from hourwise.plans.alerts import ACTIVE_ALERTS_SQL, WEEKLY_NAIVE_FORECAST_SQL
    from hourwise.plans.features import LOAD_FACTOR_EXPR_SQL
    feats = ["bias", *STATE_COLUMNS]
    pivot = ", ".join(f"coalesce(max(weight) FILTER (feature = '{f}'), 0.0) AS w_{f}" for f in feats)
    q = " + ".join(["w_bias"] + [f"w_{c} * s.{c}" for c in STATE_COLUMNS])
    qs = ", ".join(f"coalesce((SELECT {q} FROM wp WHERE wp.action_id = {a}), 0.0) AS q{a}"
                   for a in range(len(ACTIONS)))
    as_of = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
    lf = LOAD_FACTOR_EXPR_SQL.replace("(ts AT TIME ZONE 'UTC')", f"({as_of} AT TIME ZONE 'UTC')")
    h, d = f"hour({as_of} AT TIME ZONE 'UTC')", f"(isodow({as_of} AT TIME ZONE 'UTC') - 1)"

    def n(x):
        return f"least(greatest(({x}) / 6.0, 0), 1)"
    reasons = ", ".join(f"'{REASONS[a]}'" for a in ACTIONS)
    return f"""
WITH al AS ({ACTIVE_ALERTS_SQL}),
fc AS ({WEEKLY_NAIVE_FORECAST_SQL}),
f AS (SELECT series_id, max(predicted_cost) FILTER (hour_ahead = 1) AS f1, max(predicted_cost) FILTER (hour_ahead = 3) AS f3,
             max(predicted_cost) FILTER (hour_ahead = 6) AS f6 FROM fc WHERE provider = 'aws' GROUP BY series_id),
pol AS (SELECT arg_max(policy_id, created_at) AS pid FROM policy_weights),
wp AS (SELECT action_id, {pivot}
       FROM (SELECT DISTINCT action_id, feature, weight FROM policy_weights
             WHERE policy_id = (SELECT pid FROM pol)) GROUP BY action_id),
s AS (
  SELECT al.series_id, al.provider || '-' || CAST(al.hour_ahead AS VARCHAR) AS id, al.provider, al.hour_ahead,
         {n('al.predicted_cost')} AS cost_n, {n('f.f1')} AS forecast_1h_n, {n('f.f3')} AS forecast_3h_n,
         {n('f.f6')} AS forecast_6h_n, least(greatest({lf} / 1.5, 0), 1) AS load_factor_n,
         sin(2 * pi() * {h} / 24) AS hour_sin, cos(2 * pi() * {h} / 24) AS hour_cos,
         sin(2 * pi() * {d} / 7) AS dow_sin, cos(2 * pi() * {d} / 7) AS dow_cos,
         CASE WHEN al.provider = 'aws' THEN 1.0 ELSE 0.0 END AS is_aws,
         CASE WHEN al.provider = 'azure' THEN 1.0 ELSE 0.0 END AS is_azure
  FROM al LEFT JOIN f USING (series_id)
), q AS (SELECT s.*, {qs} FROM s),
a AS (SELECT *, CASE WHEN q0 = greatest(q0, q1, q2, q3) THEN 0 WHEN q1 = greatest(q0, q1, q2, q3) THEN 1
                     WHEN q2 = greatest(q0, q1, q2, q3) THEN 2 ELSE 3 END AS act FROM q)
SELECT series_id, id, provider, hour_ahead,
       CASE WHEN (SELECT pid FROM pol) IS NULL THEN '{FALLBACK_ACTION}'
            ELSE ['scale_up', 'scale_down', 'migrate_aws', 'migrate_azure'][act + 1] END AS rl_action,
       CASE WHEN (SELECT pid FROM pol) IS NULL THEN '{FALLBACK_REASON}' ELSE [{reasons}][act + 1] END AS rl_reasoning
FROM a
"""


ALERT_ACTIONS_SQL = _alert_actions_sql()


def _spark_round_sql(x: str, digits: int) -> str:
    """Half-away rounding of the shortest decimal form of a double, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {digits}) AS DOUBLE)"


def _action_recommendation_sql() -> str:
    from hourwise.plans.features import LOAD_FACTOR_EXPR_SQL
    from hourwise.plans.validation import VALIDATE_ACTION_REQUESTS_SQL
    feats = ["bias", *STATE_COLUMNS]
    pivot = ", ".join(f"coalesce(max(weight) FILTER (feature = '{f}'), 0.0) AS w_{f}" for f in feats)
    qs = ", ".join("coalesce((SELECT " + " + ".join(["w_bias"] + [f"w_{c} * s.{c}" for c in STATE_COLUMNS])
                   + f" FROM wp WHERE wp.action_id = {a}), 0.0) AS q{a}" for a in range(len(ACTIONS)))
    lf = LOAD_FACTOR_EXPR_SQL.replace("ts AT TIME ZONE 'UTC'", "t1 AT TIME ZONE 'UTC'")
    h, d = "hour(t1 AT TIME ZONE 'UTC')", "(isodow(t1 AT TIME ZONE 'UTC') - 1)"

    def n(x):
        return f"least(greatest(({x}) / 6.0, 0), 1)"

    def f_at(k):
        return (f"greatest(0.05, coalesce((SELECT c.cost FROM cost_series c WHERE c.series_id = r.series_id "
                f"AND c.ts = r.s - INTERVAL {168 - k} HOUR), 0.0))")
    reasons = ", ".join(f"'{REASONS[a]}'" for a in ACTIONS)
    effects = ", ".join(f"{e}::DOUBLE" for e in ACTION_EFFECT)
    return f"""
WITH v AS ({VALIDATE_ACTION_REQUESTS_SQL}),
r AS (
  SELECT v.request_id, q.series_id, v.current_cost, v.provider, v.scale_factor,
         to_timestamp(floor(epoch(q.requested_at) / 3600) * 3600) AS s
  FROM v JOIN action_requests q USING (request_id) WHERE v.kind = 'recommend' AND v.error IS NULL
), pol AS (SELECT arg_max(policy_id, created_at) AS pid FROM policy_weights),
wp AS (SELECT action_id, {pivot}
       FROM (SELECT DISTINCT action_id, feature, weight FROM policy_weights
             WHERE policy_id = (SELECT pid FROM pol)) GROUP BY action_id),
f AS (SELECT r.*, {f_at(1)} AS f1, {f_at(3)} AS f3, {f_at(6)} AS f6, r.s + INTERVAL 1 HOUR AS t1 FROM r),
s AS (
  SELECT f.*, {n('current_cost')} AS cost_n, {n('f1')} AS forecast_1h_n, {n('f3')} AS forecast_3h_n,
         {n('f6')} AS forecast_6h_n, least(greatest({lf} / 1.5, 0), 1) AS load_factor_n,
         sin(2 * pi() * {h} / 24) AS hour_sin, cos(2 * pi() * {h} / 24) AS hour_cos,
         sin(2 * pi() * {d} / 7) AS dow_sin, cos(2 * pi() * {d} / 7) AS dow_cos,
         CASE WHEN provider = 'aws' THEN 1.0 ELSE 0.0 END AS is_aws,
         CASE WHEN provider = 'azure' THEN 1.0 ELSE 0.0 END AS is_azure
  FROM f
), q AS (SELECT s.*, {qs} FROM s),
a AS (SELECT *, CASE WHEN q0 = greatest(q0, q1, q2, q3) THEN 0 WHEN q1 = greatest(q0, q1, q2, q3) THEN 1
                     WHEN q2 = greatest(q0, q1, q2, q3) THEN 2 ELSE 3 END AS act FROM q),
e AS (SELECT *, f1 * scale_factor * [{effects}][act + 1] AS after FROM a)
SELECT request_id, series_id, ['scale_up', 'scale_down', 'migrate_aws', 'migrate_azure'][act + 1] AS action,
       CAST(act AS INTEGER) AS action_id, [{reasons}][act + 1] AS reasoning,
       {_spark_round_sql('f1', 4)} AS forecast_1h,
       {_spark_round_sql('greatest(after, 0.05)', 4)} AS estimated_cost_after,
       {_spark_round_sql('100.0 * (current_cost - after) / current_cost', 1)} AS cost_saving_pct
FROM e
"""


ACTION_RECOMMENDATION_JOB_SQL = _action_recommendation_sql()
