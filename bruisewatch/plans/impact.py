"""Impact-analysis jobs over the recordings table (and material curves).

Each job takes ``(spark, data_dir)``, scans the tables it needs from
``data_dir`` and returns a DataFrame; jobs that also export files write them
under a fresh folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bruisewatch.functions import motion as M
from bruisewatch.functions.motion import (
    ACCEL_LSB, GYRO_LSB, accel_magnitude_g, format_2dp, gyro_magnitude_dps, impact_class,
    rotate_basis, unit_direction,
)
from bruisewatch.functions.timecols import from_micros
from bruisewatch.operators import recordings as R
from bruisewatch.operators import curve as C
from bruisewatch.operators.curve import DEFAULT_CURVE
from bruisewatch.operators.grid import STEP_US, bucket_start, fill_grid, resample_mean as bucket_means
from bruisewatch.operators.grid import time_grid as grid_of_buckets
from bruisewatch.operators.impact import collisions, zone_grid, zone_impact_counts, zoned_rows
from bruisewatch.operators.surface import contact_patch as patch_of, hardest_samples, sphere_mesh
from bruisewatch.operators.zones import (
    change_points as peaks_of, change_scores as scores_of,
    positioned_magnitudes,
)
from bruisewatch.schemas import ACCEL, CHANNELS, GYRO, QUAT
from bruisewatch.session import run_dir
from bruisewatch.sources.files import read_csv, read_recordings, write_csv, write_recordings
from bruisewatch.sources.tables import read_table

KEYS = ["recording_id"]
ROW_ID = ["recording_id", "_time", "packet_id"]


def _recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recordings")


def _curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.densify_curve(read_table(spark, data_dir, "material_curves"))


# ---- per-reading measures -------------------------------------------------

def impact_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings per recording and impact class (thresholds 1, 2, 3 g)."""
    rec = _recordings(spark, data_dir)
    return (rec.withColumn("impact", impact_class(accel_magnitude_g()))
            .groupBy("recording_id", "impact").agg(F.count(F.lit(1)).alias("rows")))


def magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceleration magnitude in g and rotation magnitude in degrees/s per reading."""
    rec = _recordings(spark, data_dir)
    return rec.select(*ROW_ID, accel_magnitude_g().alias("accel_mag"),
                      gyro_magnitude_dps().alias("gyro_mag"))


def impact_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity on a 0 to 1 scale, saturating at 4 g."""
    rec = _recordings(spark, data_dir)
    return rec.select(*ROW_ID, M.impact_severity(accel_magnitude_g()).alias("severity"))


def impact_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit direction of each reading's acceleration."""
    rec = _recordings(spark, data_dir)
    d = unit_direction(*[F.col(a) / F.lit(ACCEL_LSB) for a in ACCEL])
    return rec.select(*ROW_ID, d[0].alias("dir_x"), d[1].alias("dir_y"), d[2].alias("dir_z"))


def impact_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force on the fruit in newtons."""
    rec = _recordings(spark, data_dir)
    return rec.select(*ROW_ID, M.impact_force(accel_magnitude_g()).alias("force_n"))


def body_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor body's basis vectors rotated by each reading's quaternion."""
    rec = _recordings(spark, data_dir)
    axes = rotate_basis(*QUAT)
    return rec.select(*ROW_ID, *[e.alias(n) for n, e in axes.items()])


def band_exceedance(spark: SparkSession, data_dir: str, accel_limit: float = 2.0,
                    gyro_limit: float = 400.0) -> DataFrame:
    """Readings outside +-2 g or +-400 degrees/s, per recording and axis."""
    rec = _recordings(spark, data_dir)
    per_axis = []
    for axis in CHANNELS[:6]:
        lsb, limit = (GYRO_LSB, gyro_limit) if axis in GYRO else (ACCEL_LSB, accel_limit)
        v = F.col(axis) / F.lit(lsb)
        per_axis.append(F.struct(F.lit(axis).alias("axis"), v.isNotNull().cast("long").alias("r"),
                                 (F.abs(v) > F.lit(limit)).cast("long").alias("x")))
    long = rec.select("recording_id", F.explode(F.array(*per_axis)).alias("e"))
    return (long.groupBy("recording_id", F.col("e.axis").alias("axis"))
            .agg(F.sum("e.r").alias("readings"), F.coalesce(F.sum("e.x"), F.lit(0)).alias("exceeding")))


def remove_gravity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw acceleration minus the gravity vector (0, 0, 4096) counts."""
    rec = R.remove_gravity(_recordings(spark, data_dir))
    return rec.select(*ROW_ID, *ACCEL)


def select_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recording id, time and the six motion channels."""
    return R.select_channels(_recordings(spark, data_dir))


def encode_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings as a replayable gateway packet log (two-decimal values)."""
    rec = _recordings(spark, data_dir).dropna(subset=CHANNELS)
    gyro, accel, quat = (F.concat_ws(",", *[format_2dp(c) for c in cols]) for cols in (GYRO, ACCEL, QUAT))
    payload = F.concat(F.col("packet_id").cast("string"), F.lit(",G:"), gyro, F.lit(",A:"), accel, F.lit(",Q:"), quat)
    return rec.select("recording_id", F.col("_time").alias("received_at"), payload.alias("payload"))


# ---- processed recordings ---------------------------------------------------

def prepare_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed recordings, exported as CSV by date and read back.

    Physical units, clock shifted by one hour, and seconds since the previous
    row. The export has a header, no index and microsecond times; the scan
    of the export is returned, so the job shows the files hold every row.
    """
    processed = R.prepare_recordings(_recordings(spark, data_dir))
    out = f"{run_dir(spark, 'prepare_recordings')}/processed"
    write_csv(processed.withColumn("date", F.to_date("_time")), out, partition_by=["date"])
    schema = processed.schema
    return read_csv(spark, out, schema).select(*schema.fieldNames())


def replay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback schedule of each processed recording."""
    return R.replay_timeline(R.prepare_recordings(_recordings(spark, data_dir)))


def recording_gaps(spark: SparkSession, data_dir: str, max_gap_s: float = 1.0) -> DataFrame:
    """Dropouts longer than ``max_gap_s`` between consecutive reading times."""
    return R.recording_gaps(_recordings(spark, data_dir), max_gap_s=max_gap_s) \
        .select("recording_id", "gap_start", "gap_end", "seconds")


def recording_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, missing values, lost packets, dropouts and the measured share of each recording."""
    return R.recording_quality(_recordings(spark, data_dir))


def recordings_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one header CSV folder per recording and scan it back."""
    out = f"{run_dir(spark, 'recordings_csv')}/recordings"
    write_recordings(_recordings(spark, data_dir), out)
    return read_recordings(spark, out)


# ---- zones -----------------------------------------------------------------

def change_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding two-window discrepancy of acceleration magnitude."""
    return scores_of(positioned_magnitudes(_recordings(spark, data_dir)))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five strongest change points per recording."""
    return peaks_of(scores_of(positioned_magnitudes(_recordings(spark, data_dir))))


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line zone of every reading with complete acceleration."""
    z = zoned_rows(_recordings(spark, data_dir))
    return z.select("recording_id", "pos", "_time", "packet_id", "zone")


# ---- grids ------------------------------------------------------------------

def resample_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each channel (physical units) per recording and 10 ms bucket."""
    rec = _recordings(spark, data_dir)
    units = {**{c: F.col(c) / F.lit(GYRO_LSB) for c in GYRO},
             **{c: F.col(c) / F.lit(ACCEL_LSB) for c in ACCEL}, **{c: F.col(c) for c in QUAT}}
    means = bucket_means(rec, KEYS, units)
    return means.select("recording_id", bucket_start("b").alias("_time"), "rows", *CHANNELS)


def time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10 ms bucket from first to last reading, with its row count."""
    grid = grid_of_buckets(_recordings(spark, data_dir), KEYS)
    return grid.select("recording_id", bucket_start("b").alias("_time"), "rows")


def _filled_accel(rec: DataFrame) -> DataFrame:
    means = bucket_means(rec, KEYS, {a: F.col(a) / F.lit(ACCEL_LSB) for a in ACCEL})
    grid = fill_grid(means, KEYS, ACCEL)
    return grid.withColumn("magnitude", F.sqrt(sum((F.col(a) * F.col(a) for a in ACCEL[1:]),
                                                   F.col(ACCEL[0]) * F.col(ACCEL[0]))))


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 ms acceleration grid with empty buckets filled linearly."""
    grid = _filled_accel(_recordings(spark, data_dir))
    return grid.select("recording_id", bucket_start("b").alias("_time"), *ACCEL, "magnitude")


def sample_at_offsets(spark: SparkSession, data_dir: str,
                      offsets: tuple[float, ...] = (0.0, 0.29, 1.5, 1_000_000.0)) -> DataFrame:
    """The grid bucket a playback cursor shows at each elapsed offset."""
    rec = _recordings(spark, data_dir)
    b = F.floor(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                 F.col("_time")) / STEP_US).cast("long")
    ext = rec.groupBy("recording_id").agg(F.min(b).alias("b0"), F.max(b).alias("b1"))
    per = ext.select("recording_id", "b0", "b1",
                     F.explode(F.array(*[F.lit(float(o)) for o in offsets])).alias("offset_s"))
    us = F.round(F.col("offset_s") * F.lit(1_000_000.0)).cast("long")
    idx = F.least(F.floor(us / F.lit(STEP_US)).cast("long"), F.col("b1") - F.col("b0"))
    return per.select("recording_id", "offset_s", idx.alias("idx"),
                      from_micros((F.col("b0") + idx) * F.lit(STEP_US)).alias("_time"))


def series_extent(spark: SparkSession, data_dir: str, curve_id: str = DEFAULT_CURVE) -> DataFrame:
    """Grid duration, acceleration range and deformation range per recording."""
    grid = _filled_accel(_recordings(spark, data_dir))
    grid = grid.withColumn("force_n", M.impact_force("magnitude"))
    grid = C.deformation_lookup(grid, _curve_points(spark, data_dir), curve_id)
    return grid.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("buckets"),
        ((F.count(F.lit(1)) - 1) * F.lit(STEP_US / 1e6)).alias("duration_s"),
        F.min(F.least(*ACCEL)).alias("accel_min"), F.max(F.greatest(*ACCEL)).alias("accel_max"),
        F.min("deformation_mm").alias("def_min"), F.max("deformation_mm").alias("def_max"))


# ---- curves -----------------------------------------------------------------

def densify_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every material curve resampled at 0.01 mm, origin knot dropped."""
    return _curve_points(spark, data_dir)


def deformation_lookup_job(spark: SparkSession, data_dir: str, curve_id: str = DEFAULT_CURVE) -> DataFrame:
    """Deformation in mm of each reading by inverse lookup of its force."""
    rec = _recordings(spark, data_dir).select(*ROW_ID, M.impact_force(accel_magnitude_g()).alias("force_n"))
    return C.deformation_lookup(rec, _curve_points(spark, data_dir), curve_id)


# ---- flagship analysis --------------------------------------------------------

def analysis_grid(rec: DataFrame, points: DataFrame, curve_id: str = DEFAULT_CURVE) -> DataFrame:
    """Full 10 ms analysis grid: zone, magnitude, severity, class, direction,
    force and deformation of every bucket of every recording."""
    grid = zone_grid(zoned_rows(rec))
    d = unit_direction(*ACCEL)
    grid = grid.select("recording_id", "_time", "occupied", "zone", *ACCEL, "magnitude",
                       M.impact_severity("magnitude").alias("severity"),
                       impact_class("magnitude").alias("impact"),
                       d[0].alias("dir_x"), d[1].alias("dir_y"), d[2].alias("dir_z"),
                       M.impact_force("magnitude").alias("force_n"))
    return C.deformation_lookup(grid, points, curve_id)


def impact_analysis_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10 ms bucket of every recording with all its impact measures."""
    return analysis_grid(_recordings(spark, data_dir), _curve_points(spark, data_dir))


def zone_impact_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording, 10 ms grid buckets of each line zone in each impact class.

    Zones come from change points of the raw acceleration magnitude; the grid
    averages and linearly fills the axes and zone label; a bucket's class is
    how many of 1, 2 and 3 g its magnitude strictly exceeds.
    """
    grid = zone_grid(zoned_rows(_recordings(spark, data_dir)))
    return zone_impact_counts(grid).select("recording_id", "zone", "impact", "buckets")


def impact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate collisions in each recording: when, in which zone, how hard and on which side."""
    hits = collisions(zoned_rows(_recordings(spark, data_dir)))
    return C.deformation_lookup(hits, _curve_points(spark, data_dir), DEFAULT_CURVE)


def zone_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording and zone: seconds spent, peak magnitude and peak deformation.

    The zone with the highest peaks is where the line hurts the fruit most.
    """
    grid = impact_analysis_grid(spark, data_dir)
    return grid.groupBy("recording_id", "zone").agg(
        F.count(F.lit(1)).alias("buckets"),
        (F.count(F.lit(1)) * F.lit(STEP_US / 1e6)).alias("seconds"),
        F.max("magnitude").alias("peak_accel_g"),
        F.max("deformation_mm").alias("peak_deformation_mm"),
        F.sum((F.col("impact") > 0).cast("long")).alias("impact_buckets"))


def surface_hit_map(spark: SparkSession, data_dir: str, resolution: int = 60) -> DataFrame:
    """Where the fruit was hit: collisions for each triangle of its surface, and the hardest of them."""
    hits = collisions(zoned_rows(_recordings(spark, data_dir))).where("recording_id is not null")
    size = F.floor(F.lit(1000.0) * F.least("peak_magnitude", F.lit(M.CRITICAL_G)) / F.lit(M.CRITICAL_G)).cast("int")
    keys = ["recording_id", "event", "peak_magnitude"]
    samples = hits.select(*keys, *[F.col(f"dir_{a}").alias(f"d{a}") for a in "xyz"], size.alias("size"))
    covered = patch_of(samples, sphere_mesh(spark, resolution), keys).select("recording_id", "triangle_id", "peak_magnitude")
    # Dealt out first: few tasks make the triangles, and none could count all of theirs in bounded memory.
    return covered.repartition("recording_id", "triangle_id").groupBy("recording_id", "triangle_id").agg(
        F.count(F.lit(1)).alias("hits"), F.max("peak_magnitude").alias("peak_magnitude"))


def contact_patch(spark: SparkSession, data_dir: str, resolution: int = 60) -> DataFrame:
    """Sphere triangles covering the hardest hit of each recording."""
    samples = hardest_samples(_recordings(spark, data_dir))
    return patch_of(samples, sphere_mesh(spark, resolution))


# ---- reference SQL (DuckDB) stating what some of these jobs return --------------

_MAG = "sqrt(accel_x * accel_x + accel_y * accel_y + accel_z * accel_z) / 4096"

IMPACT_CLASS_COUNTS_SQL = f"""
SELECT recording_id,
       CAST(CASE WHEN {_MAG} > 3 THEN 3 WHEN {_MAG} > 2 THEN 2 WHEN {_MAG} > 1 THEN 1 ELSE 0 END AS INTEGER)
         AS impact,
       count(*) AS rows
FROM recordings GROUP BY ALL
"""

MAGNITUDES_SQL = f"""
SELECT recording_id, _time, packet_id, {_MAG} AS accel_mag,
       sqrt(gyro_x * gyro_x + gyro_y * gyro_y + gyro_z * gyro_z) / 16.4 AS gyro_mag
FROM recordings
"""

IMPACT_SEVERITY_SQL = f"""
SELECT recording_id, _time, packet_id,
       CASE WHEN {_MAG} IS NOT NULL THEN least(greatest({_MAG}, 0), 4.0) / 4.0 END AS severity
FROM recordings
"""

IMPACT_FORCE_SQL = f"""
SELECT recording_id, _time, packet_id, {_MAG} * 9.806 * 0.2 AS force_n FROM recordings
"""

BAND_EXCEEDANCE_SQL = """
WITH v AS (
  SELECT * FROM (SELECT recording_id, gyro_x / 16.4 AS gyro_x, gyro_y / 16.4 AS gyro_y, gyro_z / 16.4 AS gyro_z,
                        accel_x / 4096 AS accel_x, accel_y / 4096 AS accel_y, accel_z / 4096 AS accel_z
                 FROM recordings)
  UNPIVOT INCLUDE NULLS (v FOR axis IN (gyro_x, gyro_y, gyro_z, accel_x, accel_y, accel_z)))
SELECT recording_id, axis, count(v) AS readings,
       count(*) FILTER (WHERE abs(v) > CASE WHEN axis LIKE 'gyro%' THEN 400.0 ELSE 2.0 END) AS exceeding
FROM v GROUP BY ALL
"""

REMOVE_GRAVITY_SQL = """
SELECT recording_id, _time, packet_id, accel_x - 0.0 AS accel_x, accel_y - 0.0 AS accel_y,
       accel_z - 4096.0 AS accel_z
FROM recordings
"""

SELECT_CHANNELS_SQL = """
SELECT recording_id, _time, gyro_x, gyro_y, gyro_z, accel_x, accel_y, accel_z FROM recordings
"""

RESAMPLE_MEAN_SQL = """
SELECT recording_id, make_timestamp((epoch_us(_time) // 10000) * 10000) AS _time, count(*) AS rows,
       avg(gyro_x / 16.4) AS gyro_x, avg(gyro_y / 16.4) AS gyro_y, avg(gyro_z / 16.4) AS gyro_z,
       avg(accel_x / 4096) AS accel_x, avg(accel_y / 4096) AS accel_y, avg(accel_z / 4096) AS accel_z,
       avg(quat_x) AS quat_x, avg(quat_y) AS quat_y, avg(quat_z) AS quat_z, avg(quat_w) AS quat_w
FROM recordings GROUP BY recording_id, epoch_us(_time) // 10000
"""

TIME_GRID_SQL = """
WITH b AS (SELECT recording_id, epoch_us(_time) // 10000 AS b FROM recordings),
e AS (SELECT recording_id, min(b) AS lo, max(b) AS hi FROM b GROUP BY recording_id),
g AS (SELECT recording_id, unnest(range(lo, hi + 1)) AS b FROM e),
c AS (SELECT recording_id, b, count(*) AS n FROM b GROUP BY ALL)
SELECT g.recording_id, make_timestamp(g.b * 10000) AS _time, coalesce(c.n, 0) AS rows
FROM g LEFT JOIN c USING (recording_id, b)
"""

RECORDING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT recording_id, _time FROM recordings),
p AS (SELECT recording_id, lag(_time) OVER (PARTITION BY recording_id ORDER BY _time) AS gap_start,
             _time AS gap_end FROM t)
SELECT recording_id, gap_start, gap_end, epoch_us(gap_end - gap_start) / 1e6 AS seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end - gap_start) / 1e6 > 1.0
"""

SAMPLE_AT_OFFSETS_SQL = """
WITH e AS (SELECT recording_id, min(epoch_us(_time) // 10000) AS b0, max(epoch_us(_time) // 10000) AS b1
           FROM recordings GROUP BY recording_id),
o AS (SELECT unnest([0.0, 0.29, 1.5, 1000000.0]) AS offset_s)
SELECT recording_id, offset_s, least(CAST(floor(round(offset_s * 1e6) / 10000) AS BIGINT), b1 - b0) AS idx,
       make_timestamp((b0 + least(CAST(floor(round(offset_s * 1e6) / 10000) AS BIGINT), b1 - b0)) * 10000)
         AS _time
FROM e, o
"""

CHANGE_SCORES_SQL = f"""
WITH v AS (
  SELECT recording_id, {_MAG} AS m,
         row_number() OVER (PARTITION BY recording_id ORDER BY _time, packet_id, gyro_x, gyro_y, gyro_z,
                            accel_x, accel_y, accel_z, quat_x, quat_y, quat_z, quat_w) - 1 AS pos,
         count(*) OVER (PARTITION BY recording_id) AS n
  FROM recordings WHERE accel_x IS NOT NULL AND accel_y IS NOT NULL AND accel_z IS NOT NULL),
w AS (
  SELECT *, avg(m) OVER (PARTITION BY recording_id ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS l,
            avg(m) OVER (PARTITION BY recording_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS r
  FROM v)
SELECT recording_id, CAST(pos AS INTEGER) AS pos, 25 * (l - r) * (l - r) AS score
FROM w WHERE pos % 5 = 0 AND pos >= 50 AND pos < n - 50
"""

DENSIFY_CURVE_SQL = """
WITH k AS (SELECT DISTINCT curve_id, knot, deformation_mm, force_n FROM material_curves WHERE knot <> 0),
s AS (SELECT curve_id, deformation_mm AS d_lo, force_n AS f_lo,
             lead(deformation_mm) OVER (PARTITION BY curve_id ORDER BY knot) AS d_hi,
             lead(force_n) OVER (PARTITION BY curve_id ORDER BY knot) AS f_hi FROM k),
b AS (SELECT curve_id, min(deformation_mm) AS d0, max(deformation_mm) AS dmax FROM k GROUP BY curve_id
      HAVING count(*) >= 2),
p AS (SELECT curve_id, i, d0 + 0.01 * i AS d, dmax
      FROM (SELECT curve_id, d0, dmax, unnest(range(0, CAST(ceil((dmax - d0) / 0.01) AS BIGINT) + 2)) AS i FROM b)
      WHERE d0 + 0.01 * i < dmax)
SELECT p.curve_id, CAST(p.i AS INTEGER) AS i, p.d AS deformation_mm,
       (s.f_hi - s.f_lo) / (s.d_hi - s.d_lo) * (p.d - s.d_lo) + s.f_lo AS force_n
FROM p JOIN s ON p.curve_id = s.curve_id AND s.d_hi IS NOT NULL AND p.d >= s.d_lo AND p.d < s.d_hi
"""

RECORDING_QUALITY_SQL = """
WITH d AS (
  SELECT *, count(*) AS n FROM recordings GROUP BY ALL),
c AS (
  SELECT recording_id, sum(n) AS readings, sum(n - 1) AS repeats,
         count(*) FILTER (gyro_x IS NULL OR gyro_y IS NULL OR gyro_z IS NULL OR accel_x IS NULL OR accel_y IS NULL OR accel_z IS NULL
                          OR quat_x IS NULL OR quat_y IS NULL OR quat_z IS NULL OR quat_w IS NULL) AS incomplete
  FROM d GROUP BY ALL),
p AS (
  SELECT *, packet_id - lag(packet_id) OVER w AS step, epoch_us(_time) - epoch_us(lag(_time) OVER w) AS gap,
         epoch_us(_time) // 10000 AS b
  FROM (SELECT DISTINCT recording_id, _time, packet_id FROM recordings)
  WINDOW w AS (PARTITION BY recording_id ORDER BY _time, packet_id))
SELECT c.*, s.* EXCLUDE (recording_id) FROM c JOIN (
  SELECT recording_id, count(*) FILTER (step <= 0) AS restarts, coalesce(sum(step - 1) FILTER (step > 0), 0) AS missing_packets,
         coalesce(sum(gap) FILTER (gap > 1000000), 0) / 1e6 AS dropout_s,
         count(DISTINCT b) / (max(b) - min(b) + 1) AS measured_share
  FROM p GROUP BY ALL) s USING (recording_id)
"""
