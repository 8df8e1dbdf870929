"""Separate collisions, grids with gaps and exposure, on small made-up rows with known results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bruisewatch.operators import grid as G
from bruisewatch.operators import impact as I
from bruisewatch.plans import impact, points
from bruisewatch.schemas import MATERIAL_CURVES, POINTS, RECORDINGS
from bruisewatch.sources.tables import read_table

T0 = dt.datetime(2024, 3, 1, 8)


def plain_collisions(rows):
    """Spans and peaks of one recording's collisions, from (pos, time, g)."""
    runs, before = [], None
    for pos, time, g in sorted(rows):
        if g > 2:
            if before is None or pos != before[0] + 1 or (time - before[1]).total_seconds() > 1:
                runs.append([])
            runs[-1].append((g, time))
            before = pos, time
    return [(run[0][1], run[-1][1], max(g for g, _ in run)) for run in runs]


def found_collisions(zoned, **options):
    found = {}
    for r in I.collisions(zoned, **options).orderBy("recording_id", "event").collect():
        found.setdefault(r["recording_id"], []).append((r["start_time"], r["end_time"], r["peak_magnitude"]))
        assert r["event"] == len(found[r["recording_id"]]) - 1
    return found


@pytest.mark.parametrize("chunk", [2, 3, 1000])
def test_a_run_over_a_chunk_border_is_one_collision(spark, chunk):
    pulls = [1, 3, 4, 3, 1, 3, 3, 5, 5, 2, 2.5, 2.5]
    seconds = [0, .1, .2, .3, .4, .5, .6, .7, 1.7, 1.8, 1.9, 3]  # 1 s after the reading before still goes on, more does not
    rows = [(1, n, T0 + dt.timedelta(seconds=s), n // 6, float(g), 0.0, 0.0, g * 4096.0) for n, (s, g) in enumerate(zip(seconds, pulls, strict=True))]
    zoned = spark.createDataFrame(rows, "recording_id long, pos int, _time timestamp_ntz, zone int, m double, accel_x double, accel_y double, accel_z double")
    assert found_collisions(zoned, chunk=chunk)[1] == plain_collisions([(r[1], r[2], r[4]) for r in rows])
    peaks = I.collisions(zoned, chunk=chunk).orderBy("event").select("zone", "dir_z", "force_n").collect()
    assert [(r["zone"], r["dir_z"]) for r in peaks] == [(0, 1), (1, 1), (1, 1), (1, 1)]
    assert peaks[1]["force_n"] == pytest.approx(5 * 9.806 * 0.2)


def test_collisions_of_whole_recordings(spark, small_dir):
    zoned = I.zoned_rows(read_table(spark, small_dir, "recordings"))
    rows = {}
    for r in zoned.select("recording_id", "pos", "_time", "m").collect():
        rows.setdefault(r[0], []).append(tuple(r)[1:])
    want = {k: found for k, v in rows.items() if (found := plain_collisions(v))}
    assert want and found_collisions(zoned) == want


def test_every_collision_marks_the_surface(spark, tmp_path):
    pulls = [0, 3, 0, 2.5, 0, 9, 0]
    rows = [(1, T0 + dt.timedelta(seconds=n / 30), n, 0.0, 0.0, 0.0, 0.0, 0.0, g * 4096.0, 1.0, 0.0, 0.0, 0.0, None) for n, g in enumerate(pulls)]
    spark.createDataFrame(rows, RECORDINGS).write.parquet(str(tmp_path / "recordings.parquet"))
    marks = impact.surface_hit_map(spark, str(tmp_path)).groupBy("hits", "peak_magnitude").count().collect()
    assert sorted(map(tuple, marks)) == [(1, 9.0, 250), (2, 9.0, 125), (3, 9.0, 625)]


def test_a_gap_of_days_adds_no_buckets(spark):
    times = [T0 + dt.timedelta(seconds=s) for s in (0, 0.02, 0.02, 1.02, 400_000, 400_000, 400_000.01)]
    rows = spark.createDataFrame([(1, t) for t in times], "recording_id long, _time timestamp_ntz")
    grid = G.time_grid(rows, ["recording_id"], max_gap_s=1.0).groupBy("stretch").agg(F.count("*"), F.sum("rows")).collect()
    assert sorted(map(tuple, grid)) == [(0, 103, 4), (1, 2, 3)]
    assert G.time_grid(rows.where(F.col("_time") < T0 + dt.timedelta(days=1)), ["recording_id"]).count() == 103


def test_exposure_per_unbroken_stretch(spark, tmp_path):
    def point(address, second, g, line="line_1"):
        return ("nicla", address, line, T0 + dt.timedelta(seconds=second), 0, 0.0, 0.0, 0.0, 0.0, 0.0, g * 4096.0, 1.0, 0.0, 0.0, 0.0)

    rows = [point("A", 0, 0.5), point("A", 0, 0.5), point("A", 0.04, 2.5, None), point("A", 90_000, 4.0), point(None, 0, 9.0)]
    spark.createDataFrame(rows, POINTS).write.parquet(str(tmp_path / "points.parquet"))
    found = points.device_exposure_history(spark, str(tmp_path)).orderBy("start_time").collect()
    assert [(r["address"], r["readings"], r["end_time"]) for r in found] == [("A", 2, T0 + dt.timedelta(seconds=0.04)), ("A", 1, T0 + dt.timedelta(seconds=90_000))]
    assert [tuple(r)[4:] for r in found] == [pytest.approx((0.05, 0.03, 2.5)), pytest.approx((0.01, 0.01, 4.0))]


def test_zones_are_reported_by_the_sessions_first_line(spark, tmp_path):
    def point(address, second, packet, g, line):
        return ("nicla", address, line, T0 + dt.timedelta(seconds=second), packet, 0.0, 0.0, 0.0, 0.0, 0.0, g * 4096.0, 1.0, 0.0, 0.0, 0.0)

    rows = [point("A", 0, 1, 0.5, None), point("A", 0.02, 2, 2.5, "line_2"), point("A", 0.02, 2, 2.5, "line_1"), point("A", 0.03, 3, 0.5, "line_0"),
            point("A", 5, 1, 4.0, "line_1"), point("B", 0, 1, 0.5, None)]
    spark.createDataFrame(rows, POINTS).write.parquet(str(tmp_path / "points.parquet"))
    knots = [("variety_a", k, float(k), 10.0 * k) for k in range(4)]
    spark.createDataFrame(knots, MATERIAL_CURVES).write.parquet(str(tmp_path / "material_curves.parquet"))
    found = {r["production_line"]: tuple(r)[1:] for r in points.line_zone_report(spark, str(tmp_path)).collect()}
    assert found == {"line_1": pytest.approx((0, 2, 0.05, 0.03, 4.0, 1.0)), None: pytest.approx((0, 1, 0.01, 0.0, 0.5, 1.0))}
