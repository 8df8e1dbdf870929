"""Per-reading measures on hand-computed rows."""

import pytest
from pyspark.sql import functions as F

from bruisewatch.functions import motion as M


def _one(spark, exprs, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r.asDict() for r in df.select(*exprs).collect()]


def test_severity_clips_and_keeps_null(spark):
    rows = [(0.0,), (2.0,), (5.0,), (None,)]
    out = _one(spark, [M.impact_severity("m").alias("s")], "m double", rows)
    assert [r["s"] for r in out] == [0.0, 0.5, 1.0, None]


def test_impact_class_is_strict_and_null_is_zero(spark):
    rows = [(1.0,), (1.001,), (2.0,), (3.0,), (3.001,), (None,)]
    out = _one(spark, [M.impact_class("m").alias("c")], "m double", rows)
    assert [r["c"] for r in out] == [0, 1, 1, 2, 3, 0]


def test_direction_and_zero_vector(spark):
    rows = [(3.0, 0.0, 4.0), (0.0, 0.0, 0.0), (None, 1.0, 1.0)]
    out = _one(spark, M.unit_direction("x", "y", "z"), "x double, y double, z double", rows)
    vals = [tuple(r.values()) for r in out]
    assert vals[0] == pytest.approx((0.6, 0.0, 0.8))
    assert vals[1] == (0.0, 0.0, 0.0)
    assert vals[2] == (None, None, None)


def test_force_of_one_g(spark):
    out = _one(spark, [M.impact_force("m").alias("f")], "m double", [(1.0,)])
    assert out[0]["f"] == pytest.approx(1.9612)


def test_quaternion_cycles_axes(spark):
    axes = M.rotate_basis("x", "y", "z", "w")
    out = _one(spark, [e.alias(n) for n, e in axes.items()], "x double, y double, z double, w double",
               [(0.5, 0.5, 0.5, 0.5)])[0]
    assert (out["ex_x"], out["ex_y"], out["ex_z"]) == pytest.approx((0.0, 1.0, 0.0))
    assert (out["ey_x"], out["ey_y"], out["ey_z"]) == pytest.approx((0.0, 0.0, 1.0))
    assert (out["ez_x"], out["ez_y"], out["ez_z"]) == pytest.approx((1.0, 0.0, 0.0))


def test_calibration_units(spark):
    from bruisewatch.operators.recordings import calibrate
    df = spark.createDataFrame([(4096.0, 164.0)], "accel_x double, gyro_x double") \
        .withColumns({c: F.lit(0.0) for c in ["accel_y", "accel_z", "gyro_y", "gyro_z"]})
    row = calibrate(df).first()
    assert row["accel_x"] == 1.0 and row["gyro_x"] == pytest.approx(10.0)


def test_two_decimal_format_rounds_half_away(spark):
    out = _one(spark, [M.format_2dp("v").alias("t")], "v double", [(1532.0,), (-0.125,), (0.5,)])
    assert [r["t"] for r in out] == ["1532.00", "-0.13", "0.50"]
