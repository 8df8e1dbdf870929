"""Radio survey jobs over the survey table and raw scan captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bruisewatch.operators import radio as RD
from bruisewatch.session import run_dir
from bruisewatch.sources.files import read_csv, write_csv
from bruisewatch.sources.tables import read_table
from bruisewatch.schemas import RADIO_SURVEY


def _survey(spark, data_dir):
    return read_table(spark, data_dir, "radio_survey")


def reading_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between consecutive readings of each survey, distance and receiver."""
    return RD.reading_intervals(_survey(spark, data_dir)).select(
        "survey_id", "distance", "type", "timestamp", "rssi", "interval_s")


def mean_rssi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean signal strength per survey, distance and receiver."""
    return _survey(spark, data_dir).groupBy(*RD.GROUP).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("rssi").alias("mean_rssi"))


def mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spacing of readings per survey, distance and receiver."""
    return RD.group_stats(_survey(spark, data_dir)).select(*RD.GROUP, "mean_interval_s")


def complete_signal_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean strength of every distance and receiver pair of each survey; 0 when absent."""
    s = _survey(spark, data_dir)
    stats = s.groupBy(*RD.GROUP).agg(F.avg("rssi").alias("mean_rssi"))
    return RD.complete_matrix(stats, RD.level_matrix(s))


def _report(survey: DataFrame) -> DataFrame:
    return RD.complete_matrix(RD.group_stats(survey), RD.level_matrix(survey)).select(
        *RD.GROUP, "readings", "mean_rssi", "mean_interval_s")


def signal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey report of strength and spacing for all pairs, written as CSV."""
    report = _report(_survey(spark, data_dir))
    path = f"{run_dir(spark, 'signal_report')}/report"
    write_csv(report, path)
    return read_csv(spark, path, report.schema)


def sort_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey readings numbered in report order."""
    return RD.sorted_survey(_survey(spark, data_dir)).select(
        F.col("ord").cast("long").alias("ord"), "survey_id", "distance", "rssi", "timestamp", "type")


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receiver types and distances with their survey counts."""
    return RD.distinct_levels(_survey(spark, data_dir))


def filter_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan results of the target tag."""
    return RD.filter_sightings(read_table(spark, data_dir, "ble_scans"))


def first_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten target-tag sightings per capture and distance."""
    kept = RD.first_readings(RD.filter_sightings(read_table(spark, data_dir, "ble_scans")))
    return kept.select("capture_id", "distance", F.col("rank").cast("int"), "scanned_at", "address", "rssi")


def capture_to_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan captures turned into survey readings, written as a survey CSV and read back."""
    kept = RD.first_readings(RD.filter_sightings(read_table(spark, data_dir, "ble_scans")))
    survey = RD.capture_to_survey(kept)
    path = f"{run_dir(spark, 'capture_to_survey')}/survey"
    write_csv(survey, path)
    return read_csv(spark, path, RADIO_SURVEY)


# ---- reference SQL (DuckDB) stating what some of these jobs return --------------

MEAN_RSSI_SQL = """
SELECT survey_id, distance, type, count(*) AS readings, avg(rssi) AS mean_rssi
FROM radio_survey GROUP BY ALL
"""

READING_INTERVALS_SQL = """
SELECT survey_id, distance, type, timestamp, rssi,
       epoch_us(timestamp - lag(timestamp) OVER (PARTITION BY survey_id, distance, type
                                                 ORDER BY timestamp, rssi)) / 1e6 AS interval_s
FROM radio_survey
"""

SIGNAL_REPORT_SQL = """
WITH i AS (
  SELECT *, epoch_us(timestamp - lag(timestamp) OVER (PARTITION BY survey_id, distance, type
                                                      ORDER BY timestamp, rssi)) / 1e6 AS iv
  FROM radio_survey),
g AS (SELECT survey_id, distance, type, count(*) AS readings, avg(rssi) AS mean_rssi, avg(iv) AS mean_interval_s
      FROM i GROUP BY ALL),
lv AS (SELECT d.survey_id, d.distance, t.type
       FROM (SELECT DISTINCT survey_id, distance FROM radio_survey) d
       JOIN (SELECT DISTINCT survey_id, type FROM radio_survey) t USING (survey_id))
SELECT lv.survey_id, lv.distance, lv.type, coalesce(g.readings, 0) AS readings,
       CASE WHEN g.readings IS NULL THEN 0 ELSE g.mean_rssi END AS mean_rssi,
       CASE WHEN g.readings IS NULL THEN 0 ELSE g.mean_interval_s END AS mean_interval_s
FROM lv LEFT JOIN g USING (survey_id, distance, type)
"""

COMPLETE_SIGNAL_MATRIX_SQL = """
WITH g AS (SELECT survey_id, distance, type, avg(rssi) AS mean_rssi FROM radio_survey GROUP BY ALL),
lv AS (SELECT d.survey_id, d.distance, t.type
       FROM (SELECT DISTINCT survey_id, distance FROM radio_survey) d
       JOIN (SELECT DISTINCT survey_id, type FROM radio_survey) t USING (survey_id))
SELECT lv.survey_id, lv.distance, lv.type, g.survey_id IS NOT NULL AS present,
       CASE WHEN g.survey_id IS NULL THEN 0 ELSE g.mean_rssi END AS mean_rssi
FROM lv LEFT JOIN g USING (survey_id, distance, type)
"""

SORT_SURVEY_SQL = """
SELECT row_number() OVER (ORDER BY type, distance, timestamp, survey_id, rssi) AS ord,
       survey_id, distance, rssi, timestamp, type
FROM radio_survey
"""

DISTINCT_LEVELS_SQL = """
SELECT 'type' AS dimension, type AS value, count(DISTINCT survey_id) AS surveys FROM radio_survey GROUP BY type
UNION ALL
SELECT 'distance', CAST(distance AS VARCHAR), count(DISTINCT survey_id) FROM radio_survey GROUP BY distance
"""

FILTER_SIGHTINGS_SQL = """
SELECT * FROM ble_scans WHERE name IS NOT NULL AND name <> '' AND contains(name, 'Tag-')
"""

FIRST_READINGS_SQL = """
WITH r AS (
  SELECT capture_id, distance,
         row_number() OVER (PARTITION BY capture_id, distance ORDER BY scanned_at, address, rssi) AS rank,
         scanned_at, address, rssi
  FROM ble_scans WHERE name IS NOT NULL AND name <> '' AND contains(name, 'Tag-'))
SELECT capture_id, distance, CAST(rank AS INTEGER) AS rank, scanned_at, address, rssi FROM r WHERE rank <= 10
"""
