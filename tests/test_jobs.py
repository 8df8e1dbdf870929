"""Jobs over recordings, stored points and scans, on small invented rows with known results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bruisewatch.operators import points as P
from bruisewatch.operators import radio as RD
from bruisewatch.operators import recordings as R
from bruisewatch.plans import impact, points, power
from bruisewatch.schemas import BLE_SCANS, MATERIAL_CURVES, POINT_FIELDS, POINTS, POWER_LOG, POWER_RUNS, RADIO_SURVEY, RECORDINGS

T0 = dt.datetime(2024, 3, 1, 8)


def _at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A recording of four rows, at rest but for a hit of 4 g in its third, and a curve of 10 N a mm."""
    folder = tmp_path_factory.mktemp("tables")
    rows = [(7, _at(s), n, 164.0, 0.0, 0.0, 0.0, 0.0, g * 4096.0, 1.0, 0.0, 0.0, 0.0, None)
            for n, (s, g) in enumerate([(0, 1), (0.01, 1), (0.02, 4), (0.05, 1)])]
    spark.createDataFrame(rows, RECORDINGS).write.parquet(f"{folder}/recordings.parquet")
    knots = [("apple_a", k, float(k), 10.0 * k) for k in range(4)] + [(impact.DEFAULT_CURVE, k, float(k), 10.0 * k) for k in range(4)]
    spark.createDataFrame(knots, MATERIAL_CURVES).distinct().write.parquet(f"{folder}/material_curves.parquet")
    return str(folder)


def test_prepared_recordings(spark, data_dir):
    rows = impact.prepare_recordings(spark, data_dir).orderBy("packet_id").collect()
    assert [r["_time"] for r in rows] == [_at(3600 + s) for s in (0, 0.01, 0.02, 0.05)]
    assert [r["time_diff"] for r in rows] == pytest.approx([0, 0.01, 0.01, 0.03])
    assert [r["accel_z"] for r in rows] == [1, 1, 4, 1]


def test_recordings_survive_csv(spark, data_dir):
    back = impact.recordings_csv_roundtrip(spark, data_dir)
    kept = spark.read.parquet(f"{data_dir}/recordings.parquet").select(back.columns)
    assert back.count() == 4 and back.exceptAll(kept).count() == 0


def test_replay_follows_the_time_differences(spark):
    rows = spark.createDataFrame([(1, _at(n), n, d) for n, d in enumerate([0.0, 0.5, None, 2.0])],
                                 "recording_id long, _time timestamp_ntz, packet_id long, time_diff double")
    other = [c for c in RECORDINGS.fieldNames() if c not in rows.columns]
    played = R.replay_timeline(rows.withColumns({c: F.lit(0.0) for c in other})).orderBy("pos").collect()
    assert [(r["delay_s"], r["offset_s"], r["progress"]) for r in played] == [(0.01, 0.01, 25), (0.5, 0.51, 50), (0.01, 0.52, 75), (2.0, 2.52, 100)]


def test_packets_are_encoded_with_two_decimals(spark, data_dir):
    rows = impact.encode_packets(spark, data_dir).orderBy("received_at").collect()
    assert rows[2]["payload"] == "2,G:164.00,0.00,0.00,A:0.00,0.00,16384.00,Q:1.00,0.00,0.00,0.00"


def test_analysis_grid_and_what_is_drawn_from_it(spark, data_dir):
    grid = impact.impact_analysis_grid(spark, data_dir).orderBy("_time").collect()
    assert [r["magnitude"] for r in grid] == pytest.approx([1, 1, 4, 3, 2, 1])
    assert [r["impact"] for r in grid] == [0, 0, 3, 2, 1, 0]
    assert [r["occupied"] for r in grid] == [True, True, True, False, False, True]
    assert {(r["zone"], r["dir_z"]) for r in grid} == {(0, 1.0)}
    zone = impact.zone_exposure(spark, data_dir).first()
    assert (zone["buckets"], zone["impact_buckets"]) == (6, 3)
    assert (zone["seconds"], zone["peak_accel_g"]) == pytest.approx((0.06, 4))
    extent = impact.series_extent(spark, data_dir).first()
    assert extent["buckets"] == 6
    assert (extent["duration_s"], extent["accel_min"], extent["accel_max"]) == pytest.approx((0.05, 0, 4))


def _points(spark, rows):
    return spark.createDataFrame([("nicla", a, "line_1", t, n, *[float(v)] * len(POINT_FIELDS)) for a, t, n, v in rows], POINTS)


def test_merging_the_same_points_again_changes_nothing(spark):
    store = _points(spark, [("A", _at(0), 1, 1), ("A", _at(0), 1, 1), ("A", _at(1), 2, 2)])
    new = _points(spark, [("A", _at(1), 2, 5), ("A", _at(1), 2, 6), ("B", _at(1), 3, 7)]).withColumn("arrival_seq", F.col("a_x").cast("long"))
    once = P.upsert(store, new)
    assert sorted((r["address"], r["_time"], r["a_x"]) for r in once.collect()) == [("A", _at(0), 1), ("A", _at(1), 6), ("B", _at(1), 7)]
    again = P.upsert(once, new)
    assert again.exceptAll(once).count() == once.exceptAll(again).count() == 0


def test_long_records_become_wide_but_for_conflicts(spark):
    long = P.to_long(_points(spark, [("A", _at(0), 1, 1), ("A", _at(0), 1, 1), ("A", _at(1), 2, 2), ("A", _at(1), 2, 3)]))
    wide, conflicts = P.to_wide(P.filter_fields(long, ["a_x", "a_y"]), ["a_x", "a_y"])
    assert [(r["_time"], r["a_x"], r["a_y"]) for r in wide.collect()] == [(_at(0), 1, 1)]
    assert sorted((r["_time"], r["_field"], r["values"]) for r in conflicts.collect()) == [(_at(1), "a_x", 2), (_at(1), "a_y", 2)]


def test_a_rewritten_point_starts_no_session(spark, tmp_path):
    rows = [("A", _at(n), n, 4096) for n in range(4)] + [("A", _at(2), 2, 0), ("A", _at(9), 0, 0)]
    _points(spark, rows).write.parquet(str(tmp_path / "points.parquet"))
    found = points.fleet_zone_histogram(spark, str(tmp_path)).groupBy("session").agg(F.sum("buckets").alias("n")).collect()
    assert sorted(map(tuple, found)) == [(0, 301), (1, 1)]


def test_captured_sightings_become_survey_readings(spark):
    scans = [(1, 2, _at(n), name, "T", -50 - n) for n, name in enumerate(["Tag-00AB", None, "", "radio", *["Tag-00AB"] * 10])]
    kept = RD.first_readings(RD.filter_sightings(spark.createDataFrame(scans, BLE_SCANS)))
    rows = RD.capture_to_survey(kept).collect()
    assert sorted(r["rssi"] for r in rows) == [-62 + k for k in range(9)] + [-50]
    assert {(r["survey_id"], r["distance"], r["type"]) for r in rows} == {(1, 2, "capture")}


def test_mean_intervals_leave_out_the_first_reading(spark):
    survey = spark.createDataFrame([(1, 2, -50, _at(0), "laptop"), (1, 2, -60, _at(1), "laptop"), (1, 2, -70, _at(4), "laptop")], RADIO_SURVEY)
    assert tuple(RD.group_stats(survey).first()) == (1, 2, "laptop", 3, -60.0, 2.0)


def test_means_and_profiles_of_a_steady_run(spark, tmp_path):
    rows = [(1, 0.008, 3.7, "03/01/2024", f"08:00:{n // 291:02d}", (n % 291) / 291) for n in range(5000)]
    spark.createDataFrame(rows, POWER_LOG).write.parquet(str(tmp_path / "power_log.parquet"))
    spark.createDataFrame([(1, 3.7, 20, T0)], POWER_RUNS).write.parquet(str(tmp_path / "power_runs.parquet"))
    mean = power.configuration_means(spark, str(tmp_path)).first()
    assert (mean["battery_level"], mean["frequency"], mean["runs"]) == (3.7, 20, 1)
    assert (mean["rolling_current"], mean["rolling_voltage"]) == pytest.approx((8.0, 3.7))
    profile = power.mean_current_profile(spark, str(tmp_path)).collect()
    assert len(profile) >= 10 and {round(r["mean_current"], 6) for r in profile} == {8.0}
