"""Imports of small made-up files in the layouts that users and their tools save."""

import datetime as dt

import pytest

from bruisewatch.plans import imports
from bruisewatch.sources import files


def write(folder, texts):
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


HEADER = "_time,packet_id,gyro_x,gyro_y,gyro_z,accel_x,accel_y,accel_z,quat_x,quat_y,quat_z,quat_w"
VALUES = "164,0,0,0,0,4096,1,0,0,0.5"


def test_recordings_keep_folder_and_name_and_lose_their_action(spark, tmp_path):
    path = write(tmp_path / "raw", {
        "20240215/drop test + 1.csv": f"{HEADER}\n2024-02-15 10:00:01,2,{VALUES}\n2024-02-15 10:00:00.250000,1,{VALUES}\n2024-02-15 10:00:01,2,{VALUES}\n",
        "20240216/drop test + 1.csv": f"{HEADER},action\n2024-02-16 23:30:00.000001,7,{VALUES},\"left, low\"\n"})
    rows = imports.process_recording_files(spark, path, str(tmp_path / "processed")).orderBy("_time", "time_diff").collect()
    day = dt.datetime(2024, 2, 15, 11)
    assert [(r["folder"], r["file"], r["_time"], r["packet_id"], r["time_diff"]) for r in rows] == [
        ("20240215", "drop test + 1", day + dt.timedelta(seconds=0.25), 1, 0.0), ("20240215", "drop test + 1", day + dt.timedelta(seconds=1), 2, 0.0),
        ("20240215", "drop test + 1", day + dt.timedelta(seconds=1), 2, 0.75), ("20240216", "drop test + 1", dt.datetime(2024, 2, 17, 0, 30, 0, 1), 7, 0.0)]
    assert {(r["gyro_x"], r["accel_z"], r["quat_w"]) for r in rows} == {(10.0, 1.0, 0.5)}
    saved = (tmp_path / "processed/20240215/drop test + 1.csv").read_text().splitlines()
    assert saved[0] == f"{HEADER},time_diff" and len(saved) == 4
    assert sorted(p.name for p in (tmp_path / "processed").rglob("*") if p.is_file()) == ["drop test + 1.csv"] * 2


def test_meter_columns_are_found_in_each_file(spark, tmp_path):
    path = write(tmp_path, {
        "12/raw_3.7V_20Hz.csv": "Index,Reading,Unit,Value,Date,Time,Fractional Seconds\n1,0.008,A,3.7,03/01/2024,08:00:00,0.0034\n2,,A,3.6,03/01/2024,08:00:00,0.0034\n",
        "13/raw_4V_5Hz.csv": 'Value,"Fractional Seconds",Time,Date,Note,Reading\n3.9,0.5,08:00:59,03/01/2024,"warm, dry",0.009\n3.9,0.5,late,03/01/2024,,0.009\n',
        "13/readme.csv": "nothing,of,this\n1,2,3\n"})
    rows = imports.import_meter_files(spark, path).collect()
    at = dt.datetime(2024, 3, 1, 8)
    assert sorted(map(tuple, rows), key=str) == sorted([
        (12, 3.7, 20, at + dt.timedelta(microseconds=3400), 8.0, 3.7), (12, 3.7, 20, at + dt.timedelta(microseconds=3400), None, 3.6),
        (13, 4.0, 5, at + dt.timedelta(seconds=59.5), pytest.approx(9.0), 3.9), (13, 4.0, 5, None, pytest.approx(9.0), 3.9)], key=lambda r: (r[0], str(r[3]), r[5]) and str(r))


def test_curve_knots_keep_the_order_of_their_lines(spark, tmp_path):
    path = write(tmp_path, {"pear 1.csv": "Deformation (mm), Force (N),\n0.0, 0.0\n0.5, 1.25\n1.5, 3.0\n1.25, 2.5,\n\n", "fig.csv": "d,f\r\n0,0\r\n1,2\r\n"})
    rows = imports.import_curve_files(spark, path).orderBy("curve_id", "knot").collect()
    assert list(map(tuple, rows)) == [("fig", 1, 1.0, 2.0), ("pear 1", 1, 0.5, 1.25), ("pear 1", 2, 1.5, 3.0), ("pear 1", 3, 1.25, 2.5)]


def test_captures_keep_any_receiver_name(spark, tmp_path):
    names = ["laptop", "_hidden", ".dot", "", "a/b c+d", "%41", "Größe №1", " x "]
    named = spark.createDataFrame([(n,) for n in names], "type string")
    lines = named.select("type", files.F.concat(files.F.lit("7/"), imports.as_file_name(files.F.col("type")), files.F.lit(".csv")).alias("file"),
                         files.F.lit("Distance (m),RSSI (dBm),Timestamp").alias("header"), files.F.lit("2,-50,2024-03-01T08:00:00").alias("line"))
    assert files.write_files(lines.unionAll(lines), str(tmp_path / "raw"), ["line"]) == 2 * len(names)
    rows = imports.import_capture_files(spark, str(tmp_path / "raw"), str(tmp_path / "survey")).collect()
    assert sorted(map(tuple, rows)) == sorted((7, 2, -50, dt.datetime(2024, 3, 1, 8), n) for n in names * 2)
