"""Power-study jobs over the meter log and the run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bruisewatch.functions.timecols import seconds_between
from bruisewatch.operators import power as PW
from bruisewatch.session import run_dir
from bruisewatch.sources.files import write_csv
from bruisewatch.sources.tables import read_table


def _readings(spark, data_dir):
    return PW.compose_time(read_table(spark, data_dir, "power_log"))


def _runs(spark, data_dir):
    return read_table(spark, data_dir, "power_runs")


def _tail(spark, data_dir):
    return PW.tail_rows(PW.rolling_power(_readings(spark, data_dir)))


def compose_power_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter rows with one timestamp and current in mA."""
    return _readings(spark, data_dir)


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since each run's first reading."""
    r = _readings(spark, data_dir)
    first = r.groupBy("run_id").agg(F.min("_time").alias("_t0"))
    return r.join(first, "run_id").select("run_id", "_time", seconds_between("_t0", "_time").alias("elapsed_s"))


def rolling_power_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 2,000-sample mean current and voltage along each run."""
    r = PW.rolling_power(_readings(spark, data_dir))
    return r.select("run_id", F.col("pos").cast("int").alias("pos"), "_time", "rolling_current", "rolling_voltage")


def power_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final 2,910 rows (ten seconds) of each run, latest first."""
    r = _readings(spark, data_dir)
    t = PW.tail_rows(PW.numbered_readings(r))
    return t.select("run_id", F.col("rank").cast("int").alias("rank"), "_time", "current_ma", "voltage")


def steady_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rolling current over each run's last ten seconds."""
    return PW.steady_current(_tail(spark, data_dir))


def battery_life(spark: SparkSession, data_dir: str, capacity_mah: float = PW.CAPACITY_MAH) -> DataFrame:
    """Expected battery life in hours per run."""
    s = PW.steady_current(_tail(spark, data_dir))
    return s.select("run_id", PW.battery_life(F.col("steady_current_ma"), capacity_mah).alias("hours"))


def power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten seconds of each run with rolling means and configuration."""
    return PW.summary(_tail(spark, data_dir), _runs(spark, data_dir))


def power_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: configuration label, steady current and battery life.

    The summary rows are written as CSV, one folder per configuration.
    """
    runs = _runs(spark, data_dir)
    tail = _tail(spark, data_dir)
    summary = PW.summary(tail, runs).withColumn(
        "configuration", PW.configuration_label(F.col("battery_level"), F.col("frequency")))
    write_csv(summary, f"{run_dir(spark, 'power_report')}/summary", partition_by=["configuration"])
    steady = PW.steady_current(tail)
    report = runs.join(steady, "run_id", "left")
    return report.select("run_id", "battery_level", "frequency",
                         PW.configuration_label(F.col("battery_level"), F.col("frequency")).alias("label"),
                         "steady_current_ma",
                         PW.battery_life(F.col("steady_current_ma")).alias("battery_life_h"))


def configuration_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of the power summaries per battery level and frequency."""
    s = PW.summary(_tail(spark, data_dir), _runs(spark, data_dir))
    return s.groupBy("battery_level", "frequency").agg(
        F.countDistinct("run_id").alias("runs"), F.avg("elapsed_s").alias("elapsed_s"),
        F.avg("rolling_current").alias("rolling_current"), F.avg("rolling_voltage").alias("rolling_voltage"))


def smooth_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed rolling current per configuration (200-row trailing mean)."""
    runs = _runs(spark, data_dir)
    s = PW.summary(_tail(spark, data_dir), runs)
    out = PW.smooth_by_group(s, runs)
    return out.select("run_id", "pos", "battery_level", "frequency", "smoothed")


def mean_current_profile(spark: SparkSession, data_dir: str, bin_s: float = 1.0) -> DataFrame:
    """Mean rolling current per configuration and elapsed second."""
    s = PW.summary(_tail(spark, data_dir), _runs(spark, data_dir))
    return s.groupBy("battery_level", "frequency",
                     F.floor(F.col("elapsed_s") / F.lit(bin_s)).cast("int").alias("second")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("rolling_current").alias("mean_current"))


# ---- reference SQL (DuckDB) stating what some of these jobs return --------------

_READINGS = """
  SELECT run_id,
         try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S')
           + to_microseconds(CAST(round(fractional_seconds * 1e6) AS BIGINT)) AS _time,
         reading * 1000.0 AS current_ma, value AS voltage
  FROM power_log
"""
_ROLLING = f"""
  SELECT run_id, _time, current_ma, voltage,
         row_number() OVER w - 1 AS pos,
         count(*) OVER w2 AS n,
         CASE WHEN count(current_ma) OVER f = 2000 THEN avg(current_ma) OVER f END AS rolling_current,
         CASE WHEN count(voltage) OVER f = 2000 THEN avg(voltage) OVER f END AS rolling_voltage
  FROM ({_READINGS})
  WINDOW w AS (PARTITION BY run_id ORDER BY _time, current_ma, voltage),
         w2 AS (PARTITION BY run_id),
         f AS (PARTITION BY run_id ORDER BY _time, current_ma, voltage ROWS BETWEEN 1999 PRECEDING AND CURRENT ROW)
"""

COMPOSE_POWER_TIME_SQL = _READINGS

ELAPSED_SECONDS_SQL = f"""
SELECT run_id, _time, epoch_us(_time - min(_time) OVER (PARTITION BY run_id)) / 1e6 AS elapsed_s
FROM ({_READINGS})
"""

ROLLING_POWER_MEAN_SQL = f"""
SELECT run_id, CAST(pos AS INTEGER) AS pos, _time, rolling_current, rolling_voltage FROM ({_ROLLING})
"""

POWER_TAIL_ROWS_SQL = f"""
SELECT run_id, CAST(n - pos AS INTEGER) AS rank, _time, current_ma, voltage FROM ({_ROLLING})
WHERE n - pos <= 2910
"""

STEADY_CURRENT_SQL = f"""
SELECT run_id, avg(rolling_current) AS steady_current_ma FROM ({_ROLLING}) WHERE n - pos <= 2910 GROUP BY run_id
"""

BATTERY_LIFE_SQL = f"""
SELECT run_id, CASE WHEN s <> 0 THEN 100.0 / s END AS hours
FROM (SELECT run_id, avg(rolling_current) AS s FROM ({_ROLLING}) WHERE n - pos <= 2910 GROUP BY run_id)
"""

POWER_SUMMARY_SQL = f"""
WITH t AS (SELECT * FROM ({_ROLLING}) WHERE n - pos <= 2910)
SELECT t.run_id, CAST(least(n, 2910) - (n - pos) AS INTEGER) AS pos,
       epoch_us(_time - min(_time) OVER (PARTITION BY t.run_id)) / 1e6 AS elapsed_s,
       rolling_current, rolling_voltage, r.battery_level, r.frequency
FROM t JOIN power_runs r USING (run_id)
"""

POWER_REPORT_SQL = f"""
WITH s AS (SELECT run_id, avg(rolling_current) AS steady FROM ({_ROLLING}) WHERE n - pos <= 2910 GROUP BY run_id)
SELECT r.run_id, r.battery_level, r.frequency,
       printf('%.1f', r.battery_level) || 'V - ' || CAST(r.frequency AS VARCHAR) || 'Hz' AS label,
       s.steady AS steady_current_ma, CASE WHEN s.steady <> 0 THEN 100.0 / s.steady END AS battery_life_h
FROM power_runs r LEFT JOIN s USING (run_id)
"""
