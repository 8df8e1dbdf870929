"""Material curves: densified force-deformation points and inverse lookup.

A curve is a few dozen measured knots per fruit variety, a fixed-size
dimension that does not grow with the sensor data. Its densified points are
small, and adaptive execution broadcasts them once it has measured that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the force bins (N) used as the equi-join key of the lookup.
FORCE_BIN_N = 0.5
# Curve used for the deformation of the fruit variety under test.
DEFAULT_CURVE = "variety_a"


def densify_curve(knots: DataFrame, step: float = 0.01, drop_origin: bool = True) -> DataFrame:
    """Force at ``d0 + step * i`` for every ``i`` with that deformation below the largest.

    Knots are taken in knot order; repeated (curve_id, knot) rows are copies.
    With ``drop_origin`` the knot numbered 0 (the origin) is left out.
    """
    k = knots.dropDuplicates(["curve_id", "knot"])
    if drop_origin:
        k = k.where(F.col("knot") != 0)
    w = Window.partitionBy("curve_id").orderBy("knot")
    seg = k.select("curve_id", F.col("deformation_mm").alias("d_lo"), F.col("force_n").alias("f_lo"),
                   F.lead("deformation_mm").over(w).alias("d_hi"),
                   F.lead("force_n").over(w).alias("f_hi")).where(F.col("d_hi").isNotNull())
    bounds = k.groupBy("curve_id").agg(F.min("deformation_mm").alias("d0"),
                                       F.max("deformation_mm").alias("dmax"),
                                       F.count(F.lit(1)).alias("_knots")).where(F.col("_knots") >= 2)
    n = F.ceil((F.col("dmax") - F.col("d0")) / F.lit(step)).cast("long") + 1
    points = (bounds.select("curve_id", "d0", "dmax",
                            F.explode(F.sequence(F.lit(0).cast("long"), n)).alias("i"))
              .withColumn("deformation_mm", F.col("d0") + F.lit(step) * F.col("i"))
              .where(F.col("deformation_mm") < F.col("dmax")))
    last_seg = Window.partitionBy("curve_id")
    seg = seg.withColumn("_last", F.col("d_hi") == F.max("d_hi").over(last_seg))
    cond = ((points.curve_id == seg.curve_id) & (points.deformation_mm >= seg.d_lo)
            & ((points.deformation_mm < seg.d_hi) | (seg._last & (points.deformation_mm <= seg.d_hi))))
    slope = (seg.f_hi - seg.f_lo) / (seg.d_hi - seg.d_lo)
    joined = points.join(seg, cond)
    return joined.select(points.curve_id, points.i.cast("int").alias("i"), points.deformation_mm,
                         (slope * (points.deformation_mm - seg.d_lo) + seg.f_lo).alias("force_n"))


def lookup_segments(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split densified points into rising segments and per-curve clamps.

    Returns ``(segments, clamps)``. Segments cover the rising prefix up to the
    point of highest force, keyed by force bin. Clamps hold the first and last
    points: a force at or below the first gives its deformation, at or above
    the last gives the last deformation (the curve's tail may fall).
    """
    w = Window.partitionBy("curve_id").orderBy("i")
    peak = points.groupBy("curve_id").agg(
        F.min_by("i", F.struct(-F.col("force_n"), F.col("i"))).alias("_k"),
        F.min_by(F.struct("force_n", "deformation_mm"), "i").alias("_first"),
        F.max_by(F.struct("force_n", "deformation_mm"), "i").alias("_last"))
    seg = (points.select("curve_id", "i", F.col("force_n").alias("f_lo"),
                         F.col("deformation_mm").alias("d_lo"),
                         F.lead("force_n").over(w).alias("f_hi"),
                         F.lead("deformation_mm").over(w).alias("d_hi"))
           .join(peak.select("curve_id", "_k"), "curve_id")
           .where((F.col("i") < F.col("_k")) & F.col("f_hi").isNotNull()))
    dips = seg.groupBy("curve_id").agg(F.max(F.col("f_hi") < F.col("f_lo")).alias("dips"))
    seg = seg.withColumn("_bin", F.explode(F.sequence(F.floor(F.col("f_lo") / FORCE_BIN_N).cast("long"),
                                                      F.floor(F.col("f_hi") / FORCE_BIN_N).cast("long"))))
    clamps = peak.join(dips, "curve_id", "left").select("curve_id", "dips", F.col("_first.force_n").alias("f_first"),
                         F.col("_first.deformation_mm").alias("d_first"),
                         F.col("_last.force_n").alias("f_last"),
                         F.col("_last.deformation_mm").alias("d_last"))
    return seg.select("curve_id", "_bin", "f_lo", "f_hi", "d_lo", "d_hi"), clamps


def deformation_lookup(df: DataFrame, points: DataFrame, curve_id: str,
                       force: str = "force_n", out: str = "deformation_mm") -> DataFrame:
    """Deformation for each row's force by inverse lookup on one curve.

    Interpolates force to deformation on the curve's rising part, clamped at
    both ends. A null force gives a null deformation. A curve that dips is refused. The curve's two end
    points are read to the driver (four numbers); its segments are joined on
    a force bin.
    """
    seg, clamps = lookup_segments(points.where(F.col("curve_id") == curve_id))
    ends = clamps.collect()
    if not ends:
        return df.withColumn(out, F.lit(None).cast("double"))
    if ends[0]["dips"]:
        raise ValueError(f"curve {curve_id!r} falls before its highest point")
    f_first, d_first = F.lit(ends[0]["f_first"]), F.lit(ends[0]["d_first"])
    f_last, d_last = F.lit(ends[0]["f_last"]), F.lit(ends[0]["d_last"])
    seg = seg.drop("curve_id")
    rows = df.withColumn("_bin", F.floor(F.col(force) / FORCE_BIN_N).cast("long"))
    f = rows[force]
    cond = ((rows["_bin"] == seg["_bin"]) & (f > f_first) & (f < f_last)
            & (f >= seg["f_lo"]) & (f < seg["f_hi"]))
    joined = rows.join(seg, cond, "left")
    slope = (seg["d_hi"] - seg["d_lo"]) / (seg["f_hi"] - seg["f_lo"])
    value: Column = (F.when(f.isNull(), F.lit(None).cast("double"))
                     .when(f <= f_first, d_first)
                     .when(f >= f_last, d_last)
                     .otherwise(slope * (f - seg["f_lo"]) + seg["d_lo"]))
    return joined.select(*[rows[c] for c in df.columns], value.alias(out))
