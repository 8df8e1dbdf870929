"""Material-curve lookup and the contact patch against brute force."""

import math

import pytest
from pyspark.sql import functions as F

from bruisewatch.operators import curve as C
from bruisewatch.operators import surface as S


def _curve(spark):
    knots = [(0, 0.0, 0.0), (1, 0.5, 1.0), (2, 1.5, 3.0), (3, 2.5, 8.0), (4, 3.0, 11.0), (5, 3.255, 9.5)]
    return spark.createDataFrame([("c", k, d, f) for k, d, f in knots],
                                 "curve_id string, knot int, deformation_mm double, force_n double")


def test_densify_and_lookup(spark):
    points = C.densify_curve(_curve(spark))
    pts = sorted((r["i"], r["deformation_mm"], r["force_n"]) for r in points.collect())
    assert pts[0][1] == 0.5 and pts[-1][1] < 3.255 and len(pts) == 276
    assert pts[100][2] == pytest.approx(3.0)
    forces = spark.createDataFrame([(0.0,), (2.0,), (10.5,), (None,)], "force_n double")
    got = [r["deformation_mm"] for r in C.deformation_lookup(forces, points, "c").orderBy(F.col("force_n").asc_nulls_first()).collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([0.5, 1.0, 3.25])


def _brute_patch(d, size, r=60):
    r1 = r - 1
    dists = []
    for i in range(r1):
        for j in range(r1):
            th, ph = math.pi * i / r1, 2 * math.pi * j / r1
            v = (math.sin(th) * math.cos(ph), math.sin(th) * math.sin(ph), math.cos(th))
            dist = round(math.dist(d, v), 9)
            t = 2 * (i * r1 + j)
            dists += [(dist, t), (dist, t + 1)]
    return [t for _, t in sorted(dists)[:size]]


@pytest.mark.parametrize("direction,size", [((0.0, 0.0, 1.0), 4), ((0.6, 0.0, 0.8), 1000),
                                            ((0.0, 0.6, -0.8), 700), ((1.0, 0.0, 0.0), 37)])
def test_contact_patch_matches_brute_force(spark, direction, size):
    samples = spark.createDataFrame([(1, *direction, size)], "recording_id long, dx double, dy double, dz double, size int")
    got = [r["triangle_id"] for r in S.contact_patch(samples, S.sphere_mesh(spark)).orderBy("rank").collect()]
    assert got == _brute_patch(direction, size)


def test_zero_severity_has_no_patch(spark):
    samples = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 0)], "recording_id long, dx double, dy double, dz double, size int")
    assert S.contact_patch(samples, S.sphere_mesh(spark)).count() == 0


def test_patches_are_found_without_sorting_all_triangles(spark):
    samples = spark.range(300).selectExpr("id recording_id", "0.6D dx", "0D dy", "0.8D dz", "cast(id % 3 as int) size")
    patches = S.contact_patch(samples, S.sphere_mesh(spark))
    plan = patches._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan  # these would hold the triangles of every sample in a task
    nearest = _brute_patch((0.6, 0.0, 0.8), 2)
    assert sorted(map(tuple, patches.select("recording_id", "rank", "triangle_id").collect())) == [
        (k, n + 1, nearest[n]) for k in range(300) for n in range(k % 3)]


def test_only_the_strongest_readings_are_sorted(spark):
    rows = [(k, f"2024-03-01 08:00:0{n}", n, 0.0, 0.0, 4096.0 * g) for k in (1, None) for n, g in enumerate([1, -3, 3, 2])]
    readings = spark.createDataFrame(rows, "recording_id long, _time string, packet_id long, accel_x double, accel_y double, accel_z double")
    found = S.hardest_samples(readings.withColumn("_time", F.col("_time").cast("timestamp_ntz")))
    assert {tuple(r) for r in found.collect()} == {(1, 0.0, 0.0, -1.0, 750), (None, 0.0, 0.0, -1.0, 750)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by") < plan.index("LeftSemi")
