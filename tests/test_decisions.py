"""Decision replay and rewards on small made-up episodes."""

import datetime as dt

import numpy as np
import pytest

from hourwise.plans import decisions as DC

T0 = dt.datetime(2024, 1, 10, 0, 0)


@pytest.fixture(scope="module")
def flat_series(spark):
    rows = [("s", T0 + dt.timedelta(hours=h - 100), h, 1.0) for h in range(0, 400)]
    return spark.createDataFrame(rows, "series_id string, ts timestamp, hour bigint, cost double")


def _actions(spark, acts, provider="aws", episode=1):
    rows = [("s", episode, i + 1, T0 + dt.timedelta(hours=i), provider, a, T0) for i, a in enumerate(acts)]
    return spark.createDataFrame(rows, "series_id string, episode_id bigint, step int, ts timestamp, "
                                       "start_provider string, action_id int, logged_at timestamp")


def test_scale_down_sequence(spark, flat_series):
    got = DC.action_log_costing(_actions(spark, [1] * 5), flat_series).orderBy("step").collect()
    assert np.allclose([r.scale for r in got], [0.75, 0.5625, 0.421875, 0.31640625, 0.3])
    assert np.allclose([r.cost for r in got], [0.75, 0.5625, 0.421875, 0.31640625, 0.3])


def test_migration_penalties(spark, flat_series):
    # migrate to azure at step 1, back to aws at step 6 (5 apart), to azure at step 12 (6 apart).
    acts = [3, 0, 1, 1, 0, 2, 1, 0, 1, 0, 1, 3]
    got = {r.step: r for r in DC.action_log_costing(_actions(spark, acts), flat_series).collect()}
    assert got[1].penalty == pytest.approx(2.0) and got[1].provider == "azure"
    prev5 = got[5].cost
    assert got[6].penalty == pytest.approx(4 * prev5) and got[6].provider == "aws"
    assert got[12].penalty == pytest.approx(2 * got[11].cost)


def test_reward_check_value(spark):
    df = spark.createDataFrame([(0.6, 0.0, "aws", 1.0, 0.8)], "c double, p double, prov string, s double, m double")
    from pyspark.sql import functions as F
    got = df.select(DC.reward_columns(F.col("c"), F.col("p"), F.col("prov"), F.col("s"), F.col("m")).alias("r"))
    assert got.first().r == pytest.approx(0.05)


def test_terminal_bonus_only_on_full_episodes(spark, flat_series):
    full = DC.rewarded_steps(DC.costed_steps(_actions(spark, [1] * 48), flat_series))
    last = full.where("step = 48").first()
    assert last.done and last.reward > 0.5
    short = DC.rewarded_steps(DC.costed_steps(_actions(spark, [1] * 40, episode=2), flat_series))
    assert short.where("done").count() == 0


def test_greedy_ties_take_lowest_id(spark):
    df = spark.createDataFrame([("s", T0, "aws", 1.0, 2.0, 2.0, 0.0)],
                               "series_id string, ts timestamp, provider string, q_scale_up double, "
                               "q_scale_down double, q_migrate_aws double, q_migrate_azure double")
    assert DC.select_action(df).first().action == "scale_down"
    many = spark.range(4000).selectExpr("'s' AS series_id", "timestamp_seconds(id * 3600) AS ts",
                                        "'aws' AS provider", "1.0 AS q_scale_up", "0.0 AS q_scale_down",
                                        "0.0 AS q_migrate_aws", "0.0 AS q_migrate_azure")
    share = DC.select_action(many, epsilon=0.2).where("action_id != 0").count() / 4000
    assert abs(share - 0.15) < 0.03


def test_policy_fit_uses_every_transition(spark):
    """One round on 60,000 final transitions equals a direct least-squares fit."""
    from pyspark.sql import functions as F
    k = len(DC.STATE_COLUMNS)
    noise = [F.pmod(F.xxhash64("id", F.lit(j)), F.lit(1000)) / 1000 for j in range(k)]
    trans = spark.range(60_000).select(
        F.array(*noise).alias("state"), (F.col("id") % 4).cast("int").alias("action_id"),
        (F.pmod(F.xxhash64("id", F.lit("r")), F.lit(100)) / 100 + F.col("id") / 60_000).alias("reward"),
        F.lit(None).cast("array<double>").alias("next_state"), F.lit(True).alias("done"))
    policy, stats = DC.fit_policy(trans, {}, rounds=1)
    rows = trans.where("action_id = 2").toPandas()
    x = np.column_stack([np.ones(len(rows)), np.array(rows["state"].tolist())])
    want = np.linalg.lstsq(x, rows["reward"].to_numpy(), rcond=None)[0]
    assert stats[0]["n_transitions"] == 60_000
    assert [policy[2][c] for c in ("bias", *DC.STATE_COLUMNS)] == pytest.approx(want.tolist(), abs=1e-4)


def test_simulation_follows_a_policy_worked_out_by_hand(spark):
    """A made-up policy that always scales down, on costs that equal their hour number."""
    series = spark.createDataFrame([("s", T0 + dt.timedelta(hours=h), h, float(h)) for h in range(50)],
                                   "series_id string, ts timestamp, hour bigint, cost double")
    weights = spark.createDataFrame([("p", "v1", T0, 1, "bias", 1.0)], "policy_id string, version string, created_at timestamp, "
                                                                       "action_id int, feature string, weight double")
    requests = spark.createDataFrame(
        [(1, "s", T0 + dt.timedelta(hours=10, minutes=20), "aws", 3, "simulate", None),
         (2, "s", T0 + dt.timedelta(hours=47), "aws", 4, "simulate", None),
         (3, "unknown", T0, "aws", 1, "simulate", None), (4, "s", T0, "aws", 1, "simulate", "bad")],
        "request_id bigint, series_id string, requested_at timestamp, provider string, hours int, kind string, error string")
    got = {(r.request_id, r.step): r for r in DC.policy_simulation(requests, series, weights).collect()}
    assert len(got) == 3 + 4 + 1
    assert [got[1, j].cost for j in (1, 2, 3)] == pytest.approx([11 * 0.75, 12 * 0.5625, 13 * 0.421875], abs=1e-4)
    assert [got[2, j].cost for j in (1, 2, 3, 4)] == pytest.approx([48 * 0.75, 49 * 0.5625, 0, 0], abs=1e-4)
    assert got[3, 1].cost == 0 and got[1, 1].action == DC.ACTIONS[1]
