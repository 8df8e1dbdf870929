"""Ordered operators: line tagging, sessions, grids, zones and power frames."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import models
from bruisewatch.operators import devices as V
from bruisewatch.operators import grid as G
from bruisewatch.operators import power as PW
from bruisewatch.operators import zones as Z

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def test_line_as_of_follows_arrival_order(spark):
    topic = "nicla/02:10:00:00:00:01/"
    rows = [(1, topic + "movement_sensor_data", "r"), (2, topic + "prod_line", "a,b"),
            (3, topic + "movement_sensor_data", "r"), (4, topic + "prod_line", "c"),
            (5, topic + "movement_sensor_data", "r"),
            (6, "nicla/02:10:00:00:00:02/movement_sensor_data", "r")]
    df = spark.createDataFrame(rows, "arrival_seq long, topic string, payload string")
    got = {r["arrival_seq"]: r["line"] for r in V.line_as_of(df).collect()}
    assert got == {1: "test", 3: "a", 5: "c", 6: "test"}


def test_packet_sessions_split_at_restarts(spark):
    rows = [("D", T0 + dt.timedelta(seconds=i), pid) for i, pid in enumerate([0, 1, 4, 0, 1])]
    df = spark.createDataFrame(rows, "address string, received_at timestamp_ntz, packet_id long")
    got = sorted((r["session"], r["received"], r["missing"]) for r in V.packet_sessions(df).collect())
    assert got == [(0, 3, 2), (1, 2, 0)]


def test_sessions_ignore_chunking(spark):
    rng = np.random.default_rng(3)
    pids = np.concatenate([np.arange(50), np.arange(30), np.arange(5, 40, 2)])
    rows = [("D", T0 + dt.timedelta(minutes=7 * i), int(p)) for i, p in enumerate(pids)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "address string, received_at timestamp_ntz, packet_id long")
    coarse = sorted(tuple(r) for r in V.packet_sessions(df, chunk_us=10 ** 13).drop("first_time", "last_time").collect())
    fine = sorted(tuple(r) for r in V.packet_sessions(df, chunk_us=60_000_000).drop("first_time", "last_time").collect())
    assert coarse == fine and len(fine) == 3


def test_grid_fill_matches_hand_example(spark):
    # Values 1, 3, 10 at 13, 17 and 55 ms in zones 0, 1, 1.
    base = dt.datetime(1970, 1, 1)
    rows = [(1, base + dt.timedelta(milliseconds=ms), float(v), float(z))
            for ms, v, z in [(13, 1, 0), (17, 3, 1), (55, 10, 1)]]
    df = spark.createDataFrame(rows, "k long, _time timestamp_ntz, v double, zone double")
    occ = G.resample_mean(df, ["k"], {"v": F.col("v"), "zone_f": F.col("zone")})
    grid = G.fill_grid(occ, ["k"], ["v", "zone_f"]).orderBy("b").collect()
    assert [r["b"] for r in grid] == [1, 2, 3, 4, 5]
    assert [r["v"] for r in grid] == pytest.approx([2, 4, 6, 8, 10])
    assert [int(np.floor(r["zone_f"])) for r in grid] == [0, 0, 0, 0, 1]


def test_fill_grid_nulls_take_nearest_at_the_ends(spark):
    base = dt.datetime(1970, 1, 1)
    vals = [None, 1.0, None, 3.0, None]
    rows = [(1, base + dt.timedelta(milliseconds=10 * i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k long, _time timestamp_ntz, v double")
    occ = G.resample_mean(df, ["k"], {"v": F.col("v")})
    grid = G.fill_grid(occ, ["k"], ["v"]).orderBy("b").collect()
    assert [r["v"] for r in grid] == pytest.approx([1, 1, 2, 3, 3])


def test_change_point_step(spark):
    # 150 zeros then 150 ones: one breakpoint at 150 with score 25.
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base + dt.timedelta(milliseconds=33 * i), i, 0.0, 0.0, 0.0 if i < 150 else 4096.0)
            for i in range(300)]
    schema = "recording_id long, _time timestamp_ntz, packet_id long, accel_x double, accel_y double, accel_z double"
    df = spark.createDataFrame(rows, schema).withColumns(
        {c: F.lit(0.0) for c in ["gyro_x", "gyro_y", "gyro_z", "quat_x", "quat_y", "quat_z", "quat_w"]})
    pos = Z.positioned_magnitudes(df)
    breaks = Z.change_points(Z.change_scores(pos)).collect()
    assert [(b["pos"], round(b["score"], 9)) for b in breaks] == [(150, 25.0)]
    zones = {r["pos"]: r["zone"] for r in Z.assign_zones(pos, Z.change_points(Z.change_scores(pos))).collect()}
    assert zones[149] == 0 and zones[150] == 1


def test_no_breakpoints_for_short_or_flat_series(spark):
    base = dt.datetime(2024, 1, 1)
    schema = "recording_id long, _time timestamp_ntz, packet_id long, accel_x double, accel_y double, accel_z double"
    rows = [(1, base + dt.timedelta(milliseconds=33 * i), i, 0.0, 0.0, float(i % 7)) for i in range(150)]
    rows += [(2, base + dt.timedelta(milliseconds=33 * i), i, 0.0, 0.0, 4096.0) for i in range(400)]
    df = spark.createDataFrame(rows, schema).withColumns(
        {c: F.lit(0.0) for c in ["gyro_x", "gyro_y", "gyro_z", "quat_x", "quat_y", "quat_z", "quat_w"]})
    assert Z.change_points(Z.change_scores(Z.positioned_magnitudes(df))).count() == 0


def test_trailing_means_complete_and_partial(spark):
    vals = [1.0, 2.0, None, 4.0, 5.0]
    rows = [(1, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "run_id long, _time timestamp_ntz, x double").withColumn("_chunk", F.lit(0))
    full = PW.trailing_means(df, ["run_id"], ["_time"], "_chunk", {"m": "x"}, 2).orderBy("pos").collect()
    assert [r["m"] for r in full] == [None, 1.5, None, None, 4.5]
    part = PW.trailing_means(df, ["run_id"], ["_time"], "_chunk", {"m": "x"}, 2, complete=False) \
        .orderBy("pos").collect()
    assert [r["m"] for r in part] == [1.0, 1.5, 2.0, 4.0, 4.5]


def test_battery_life(spark):
    df = spark.createDataFrame([(8.0,), (0.0,), (None,)], "c double")
    assert [r[0] for r in df.select(PW.battery_life(F.col("c"))).collect()] == [12.5, None, None]


def test_zone_histogram_matches_model(spark, small_dir):
    from bruisewatch.plans import impact
    got = impact.zone_impact_histogram(spark, small_dir).toPandas()
    rec = pd.read_parquet(f"{small_dir}/recordings.parquet")
    want = models.zone_histogram(rec)
    key = ["recording_id", "zone", "impact"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert got[key + ["buckets"]].astype("int64").equals(want[key + ["buckets"]].astype("int64"))


def test_smoothing_goes_on_from_run_to_run(spark):
    """Made-up currents of two runs of one configuration and one of another; a missing one is skipped."""
    from bruisewatch.operators.power import smooth_by_group

    started = dt.datetime(2024, 3, 1, 8)
    runs = spark.createDataFrame([(1, started + dt.timedelta(hours=1)), (2, started), (3, started)], "run_id long, started_at timestamp_ntz")
    rows = [(2, 0, 1.0, 3.7), (2, 1, 3.0, 3.7), (1, 0, None, 3.7), (1, 1, 5.0, 3.7), (3, 0, 9.0, 4.1)]
    summary = spark.createDataFrame([(r, p, c, v, 20) for r, p, c, v in rows],
                                    "run_id long, pos long, rolling_current double, battery_level double, frequency int")
    found = {(r["run_id"], r["pos"]): r["smoothed"] for r in smooth_by_group(summary, runs, size=2).collect()}
    assert found == {(2, 0): 1.0, (2, 1): 2.0, (1, 0): 3.0, (1, 1): 5.0, (3, 0): 9.0}
