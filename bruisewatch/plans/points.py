"""Point-store jobs: retrieval, long and wide forms, writes and merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bruisewatch.functions.motion import ACCEL_LSB, IMPACT_THRESHOLDS, impact_force, norm3
from bruisewatch.operators import points as P
from bruisewatch.operators.curve import DEFAULT_CURVE, deformation_lookup, densify_curve
from bruisewatch.operators.grid import STEP_US, cut_at_gaps, fill_grid, resample_mean
from bruisewatch.operators.impact import zone_grid, zone_impact_counts, zoned_rows
from bruisewatch.operators.devices import with_sessions
from bruisewatch.plans.ingest import ingest_messages
from bruisewatch.schemas import ACCEL, CHANNELS, POINT_FIELDS, POINT_IDENTITY
from bruisewatch.session import run_dir
from bruisewatch.sources.files import read_csv, write_csv
from bruisewatch.sources.tables import read_table

POINT_COLUMNS = ["measurement", "address", "production_line", "_time", "packet_id", *POINT_FIELDS]
# Retrieval window of the extract: the six hours before this instant.
EXPORT_NOW = dt.datetime(2024, 3, 18, 0, 0, 0)
EXPORT_LOOKBACK = dt.timedelta(hours=6)
ACCEL_FIELDS = ["a_x", "a_y", "a_z"]


def _points(spark, data_dir):
    return read_table(spark, data_dir, "points")


def time_range_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points in the six hours before 2024-03-18 00:00."""
    return P.time_range(_points(spark, data_dir), EXPORT_LOOKBACK, EXPORT_NOW)


def filter_series(spark: SparkSession, data_dir: str, measurement: str = "nicla",
                  address: str = "02:5E:A0:00:00:01", production_line: str = "line_1") -> DataFrame:
    """Stored points of one measurement and one tagged series."""
    return P.filter_series(_points(spark, data_dir), measurement, address=address,
                           production_line=production_line)


def points_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per stored point and field."""
    return P.to_long(_points(spark, data_dir))


def filter_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long records of the acceleration fields."""
    return P.filter_fields(P.to_long(_points(spark, data_dir)), ACCEL_FIELDS)


def long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceleration records pivoted back to one column per field.

    Conflicting identities are left out and saved to a conflicts table.
    """
    long = P.filter_fields(P.to_long(_points(spark, data_dir)), ACCEL_FIELDS)
    wide, conflicts = P.to_wide(long, ACCEL_FIELDS)
    conflicts.write.parquet(f"{run_dir(spark, 'long_to_wide')}/conflicts")
    return wide


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored points with the long channel names."""
    return P.canonical_names(_points(spark, data_dir))


def export_points_wide(spark: SparkSession, store: str, measurement: str = "movement_sensor_data",
                       now: dt.datetime = EXPORT_NOW, lookback: dt.timedelta = EXPORT_LOOKBACK, **tags: str) -> DataFrame:
    """Wide extract of one measurement over the last hours from a point store, written as CSV.

    Only the folders of that measurement and these days are read. Exact repeats
    collapse; identities whose rows still differ are reported apart.
    """
    pts = P.time_range(P.filter_series(P.read_points(spark, store), measurement, **tags), lookback, now, date_col="date")
    unique, conflicts = P.split_conflicts(pts, ["packet_id", *POINT_FIELDS])
    out = run_dir(spark, "export_points_wide")
    conflicts.write.parquet(f"{out}/conflicts")
    wide = P.canonical_names(unique).select(*POINT_IDENTITY, "packet_id", *CHANNELS)
    write_csv(wide, f"{out}/extract")
    return read_csv(spark, f"{out}/extract", wide.schema)


def write_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the points as a store partitioned by measurement and date and scan it back."""
    path = f"{run_dir(spark, 'point_store')}/points"
    P.write_points(_points(spark, data_dir), path)
    return P.read_points(spark, path).select("measurement", "date", *POINT_COLUMNS[1:])


def point_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge freshly ingested points into a store of the points so far, newest write winning."""
    store = f"{run_dir(spark, 'point_store')}/points"
    P.create_store(_points(spark, data_dir), store)
    new = ingest_messages(read_table(spark, data_dir, "sensor_messages"), read_table(spark, data_dir, "device_registry"))
    P.merge_points(spark, store, new.where(F.col("reason").isNull()).select("arrival_seq", *POINT_COLUMNS).checkpoint())
    return P.read_store(spark, store).select(*POINT_COLUMNS)


def device_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagged device and day: points, time span and distinct lines."""
    pts = _points(spark, data_dir).where(F.col("address").isNotNull())
    return pts.groupBy("address", F.to_date("_time").alias("day")).agg(
        F.count(F.lit(1)).alias("points"), F.min("_time").alias("first_time"),
        F.max("_time").alias("last_time"), F.countDistinct("production_line").alias("lines"))


def combine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings and stored points in one table, tagged with their source."""
    rec = read_table(spark, data_dir, "recordings").drop("action").withColumn("source", F.lit("recording"))
    pts = P.canonical_names(_points(spark, data_dir)).drop("measurement", "production_line") \
        .withColumn("source", F.lit("point"))
    both = rec.unionByName(pts, allowMissingColumns=True)
    return both.select("source", "recording_id", "address", "_time", "packet_id", *CHANNELS)


def device_exposure_history(spark: SparkSession, data_dir: str, max_gap_s: float = 1.0) -> DataFrame:
    """Impacts on each device per unbroken stretch of its stored readings, with nothing filled in across longer gaps."""
    pts = _points(spark, data_dir).where(F.col("address").isNotNull()).distinct()
    keys = ["address", "stretch"]
    rows = cut_at_gaps(P.canonical_names(pts), ["address"], max_gap_s).checkpoint()
    spans = rows.groupBy(*keys).agg(F.min("_time").alias("start_time"), F.max("_time").alias("end_time"), F.count(F.lit(1)).alias("readings"))
    grid = fill_grid(resample_mean(rows, keys, {a: F.col(a) / F.lit(ACCEL_LSB) for a in ACCEL}), keys, ACCEL)
    seconds = F.lit(STEP_US / 1e6)
    exposure = grid.withColumn("m", norm3(*ACCEL)).groupBy(*keys).agg(
        (F.count(F.lit(1)) * seconds).alias("seconds"), (F.count_if(F.col("m") > IMPACT_THRESHOLDS[0]) * seconds).alias("impact_seconds"),
        F.max("m").alias("peak_magnitude"))
    return spans.join(exposure, keys).drop("stretch")


SESSION = ["address", "session"]


def _sessions(points: DataFrame) -> DataFrame:
    """Tagged points, repeats and rewrites collapsed, split into sessions per device at counter restarts."""
    return with_sessions(P.canonical_names(P.without_rewrites(points.where(F.col("address").isNotNull()))), time_col="_time")


def fleet_zone_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone and impact-class histogram of every device session in the point store.

    Each session goes through the same zone detection, 10 ms grid and class count as a recording.
    """
    grid = zone_grid(zoned_rows(_sessions(_points(spark, data_dir)), SESSION), SESSION)
    return zone_impact_counts(grid, SESSION).select(*SESSION, "zone", "impact", "buckets")


def line_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zone of which production line treats fruit worst, over all device sessions.

    A session belongs to the line of its earliest point that has one, even if that point was written again.
    """
    points = _points(spark, data_dir)
    sessions = _sessions(points).checkpoint()
    key = ["address", "_time", "packet_id"]
    named = points.where(F.col("production_line").isNotNull()).select(*key, "production_line").join(sessions.select(*key, "session"), key)
    lines = named.groupBy(*SESSION).agg(F.min(F.struct("_time", "production_line")).alias("_first"))
    buckets = F.count(F.lit(1))
    zones = zone_grid(zoned_rows(sessions, SESSION), SESSION).groupBy(*SESSION, "zone").agg(
        buckets.alias("_all"), F.count_if(F.col("magnitude") > IMPACT_THRESHOLDS[0]).alias("_hit"), F.max("magnitude").alias("_peak"))
    report = zones.join(lines, SESSION, "left").groupBy(F.col("_first.production_line").alias("production_line"), "zone").agg(
        buckets.alias("sessions"), (F.sum("_all") * F.lit(STEP_US / 1e6)).alias("seconds"),
        (F.sum("_hit") * F.lit(STEP_US / 1e6)).alias("impact_seconds"), F.max("_peak").alias("peak_magnitude"))
    curve = densify_curve(read_table(spark, data_dir, "material_curves"))
    return deformation_lookup(report.withColumn("_force", impact_force("peak_magnitude")), curve, DEFAULT_CURVE,
                              force="_force", out="peak_deformation_mm").drop("_force")


# ---- reference SQL (DuckDB) stating what some of these jobs return --------------

TIME_RANGE_POINTS_SQL = """
SELECT * FROM points
WHERE _time >= TIMESTAMP '2024-03-17 18:00:00' AND _time < TIMESTAMP '2024-03-18 00:00:00'
"""

FILTER_SERIES_SQL = """
SELECT * FROM points
WHERE measurement = 'nicla' AND address = '02:5E:A0:00:00:01' AND production_line = 'line_1'
"""

POINTS_TO_LONG_SQL = """
SELECT * FROM (SELECT measurement, address, production_line, _time, CAST(packet_id AS DOUBLE) AS packet_id,
                      g_x, g_y, g_z, a_x, a_y, a_z, q_x, q_y, q_z, q_w FROM points)
UNPIVOT INCLUDE NULLS (_value FOR _field IN (packet_id, g_x, g_y, g_z, a_x, a_y, a_z, q_x, q_y, q_z, q_w))
"""

FILTER_FIELDS_SQL = """
SELECT * FROM (SELECT measurement, address, production_line, _time, a_x, a_y, a_z FROM points)
UNPIVOT INCLUDE NULLS (_value FOR _field IN (a_x, a_y, a_z))
"""

CANONICAL_NAMES_SQL = """
SELECT measurement, address, production_line, _time, packet_id, g_x AS gyro_x, g_y AS gyro_y, g_z AS gyro_z,
       a_x AS accel_x, a_y AS accel_y, a_z AS accel_z, q_x AS quat_x, q_y AS quat_y, q_z AS quat_z,
       q_w AS quat_w
FROM points
"""

DEVICE_DAILY_ACTIVITY_SQL = """
SELECT address, CAST(_time AS DATE) AS day, count(*) AS points, min(_time) AS first_time,
       max(_time) AS last_time, count(DISTINCT production_line) AS lines
FROM points WHERE address IS NOT NULL GROUP BY ALL
"""

COMBINE_RUNS_SQL = """
SELECT 'recording' AS source, recording_id, CAST(NULL AS VARCHAR) AS address, _time, packet_id,
       gyro_x, gyro_y, gyro_z, accel_x, accel_y, accel_z, quat_x, quat_y, quat_z, quat_w
FROM recordings
UNION ALL
SELECT 'point', CAST(NULL AS BIGINT), address, _time, packet_id, g_x, g_y, g_z, a_x, a_y, a_z,
       q_x, q_y, q_z, q_w
FROM points
"""
