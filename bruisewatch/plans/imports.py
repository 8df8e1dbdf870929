"""Jobs over folders of files as users and their tools save them: recordings, meter exports, curves and radio captures.

Each job takes the folder and, where it also saves its result as files, the folder to write. What a
file name says about its rows becomes columns. Repeated lines stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bruisewatch.operators.power import compose_time
from bruisewatch.operators.recordings import prepare_recordings
from bruisewatch.schemas import CHANNELS, RADIO_SURVEY
from bruisewatch.sources.files import (
    CSV_OPTIONS, file_name, folder_name, read_curves, read_power_exports, read_recording_files, write_csv, write_csv_files,
)

FILE = ["folder", "file"]


def process_recording_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Bring saved recordings to physical units and save each under its own folder and name in ``out``.

    The clock is shifted by an hour, ``time_diff`` is the time since the file's previous line, and a column
    ``action`` is dropped. Returns a scan of the saved files.
    """
    processed = prepare_recordings(read_recording_files(spark, path), FILE)
    columns = ["_time", "packet_id", *CHANNELS, "time_diff"]
    write_csv_files(processed, out, F.concat("folder", F.lit("/"), "file", F.lit(".csv")), columns, columns)
    saved = spark.read.schema(processed.select(*columns).schema).options(**CSV_OPTIONS, recursiveFileLookup="true").csv(out)
    return saved.select(folder_name().alias("folder"), file_name().alias("file"), *columns)


def import_meter_files(spark: SparkSession, path: str) -> DataFrame:
    """Clean readings of many power-meter runs, saved as ``<run_id>/raw_<battery level>V_<frequency>Hz.csv``.

    Columns are found by each file's own headings.
    """
    rows = read_power_exports(spark, path)
    labels = {"battery_level": (r"_([0-9.]+)V", "double"), "frequency": (r"_([0-9]+)Hz", "int")}
    run = F.struct(F.col("folder").try_cast("long").alias("run_id"),
                   *[F.regexp_extract("file", pattern, 1).try_cast(kind).alias(name) for name, (pattern, kind) in labels.items()])
    readings = compose_time(rows.withColumn("run_id", run))
    return readings.select("run_id.*", "_time", "current_ma", "voltage")


def import_curve_files(spark: SparkSession, path: str) -> DataFrame:
    """Force-deformation curves, a file each, without their first line, the origin."""
    return read_curves(spark, path).where("knot > 0")


def as_file_name(text: Column) -> Column:
    """A file name for any text: what a name can't hold or begin with is written as in web addresses."""
    name = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    name = F.regexp_replace(F.regexp_replace(name, r"^\.", "%2E"), "^_", "%5F")
    return F.when(text == "", "%").otherwise(name)


def import_capture_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """One survey from radio captures, saved as ``<survey_id>/<receiver type>.csv``; also saved as CSV in ``out``.

    A capture has distance, signal strength and time. The type is read back as :func:`as_file_name` wrote it.
    """
    rows = spark.read.schema("distance int, rssi int, time string").options(header="true", recursiveFileLookup="true").csv(path)
    kind = F.when(file_name() == "%", "").otherwise(F.url_decode(F.replace(file_name(), F.lit("+"), F.lit("%2B"))))
    survey = rows.select(folder_name().cast("long").alias("survey_id"), "distance", "rssi",
                         F.col("time").cast("timestamp_ntz").alias("timestamp"), kind.alias("type"))
    write_csv(survey.select("distance", "rssi", "timestamp", "type"), out)
    return survey.select(*RADIO_SURVEY.fieldNames())
