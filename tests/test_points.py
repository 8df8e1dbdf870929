"""The point store's writer, time filter and rewrites, and recording files, on small invented rows."""

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

from bruisewatch.operators import points as P
from bruisewatch.schemas import POINT_FIELDS, POINTS, RECORDING_CSV
from bruisewatch.sources.files import read_recording_files

DAY = dt.datetime(2024, 3, 5)


def _rows(spark, keys):
    """Points of (address, time, counter); every other value is the counter."""
    rows = [("nicla", address, "line_1", time, packet, *[float(packet)] * len(POINT_FIELDS)) for address, time, packet in keys]
    return spark.createDataFrame(rows, POINTS)


def test_store_files_are_sorted_and_a_large_day_has_several(spark, tmp_path):
    keys = [(f"02:00:{n % 7}", DAY + dt.timedelta(seconds=(n * 37) % 5000), n) for n in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one task's
    try:
        P.write_points(_rows(spark, keys).repartition(5), str(tmp_path / "store"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = glob.glob(f"{tmp_path}/store/measurement=nicla/date=2024-03-05/*.parquet")
    assert len(files) > 1
    total = 0
    for file in files:
        table = pq.ParquetFile(file).read()
        order = list(zip(table["address"].to_pylist(), table["_time"].to_pylist(), strict=True))
        assert order == sorted(order)
        total += len(order)
    assert total == 4000


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome"])
def test_time_range_is_half_open_in_any_zone(spark, monkeypatch, zone):
    import time
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        keys = [("a", DAY + dt.timedelta(hours=h), h) for h in (17, 18, 23, 24)]
        points = _rows(spark, keys).withColumn("_time", P.F.expr("timestamp_ntz'2024-03-05 00:00:00' + make_interval(0, 0, 0, 0, packet_id)"))
        kept = P.time_range(points, dt.timedelta(hours=6), DAY + dt.timedelta(days=1)).select("packet_id").collect()
        assert sorted(r[0] for r in kept) == [18, 23]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_a_rewritten_point_counts_once(spark):
    points = _rows(spark, [("a", DAY, 1), ("a", DAY + dt.timedelta(seconds=1), 2)])
    again = points.where("packet_id = 1").withColumn("a_x", P.F.lit(9.0))
    left = P.without_rewrites(points.unionByName(again)).select("packet_id", "a_x").collect()
    assert sorted(map(tuple, left)) == [(1, 9.0), (2, 2.0)]


def test_recording_files_keep_their_name_and_whole_second_times(spark, tmp_path):
    names = [f.name for f in RECORDING_CSV.fields]
    folder = tmp_path / "recordings"
    folder.mkdir()
    for name in ("apple 1", "bowl_x_2023-12-29"):
        lines = [",".join(time if n == "_time" else "" if n == "action" else "1" for n in names)
                 for time in ("2024-02-15 10:17:49", "2024-02-15 10:17:49.250000")]
        (folder / f"{name}.csv").write_text("\n".join([",".join(names), *lines]) + "\n")
    rows = read_recording_files(spark, str(folder)).select("file", P.F.col("_time").cast("string")).collect()
    assert sorted(map(tuple, rows)) == sorted((n, t) for n in ("apple 1", "bowl_x_2023-12-29")
                                              for t in ("2024-02-15 10:17:49", "2024-02-15 10:17:49.25"))


def _files(store):
    return set(glob.glob(f"{store}/*/*/*/*.parquet"))


def test_merges_write_only_partitions_that_change(spark, tmp_path):
    store = str(tmp_path / "store")
    days = [DAY + dt.timedelta(days=n) for n in range(3)]
    P.create_store(_rows(spark, [("a", day, 1) for day in days] + [("a", DAY, 1), (None, DAY, 1)]), store)
    first = _files(store)
    new = _rows(spark, [("a", days[1], 5), ("a", days[1], 6), ("b", days[1], 7), ("a", days[2], 1)]).withColumn("arrival_seq", P.F.col("packet_id"))
    assert P.merge_points(spark, store, new) == 1
    second = _files(store)
    assert first < second and all("version=1/measurement=nicla/date=2024-03-06" in f for f in second - first)
    kept = [(None, DAY, 1), ("a", DAY, 1), ("a", days[1], 6), ("a", days[2], 1), ("b", days[1], 7)]
    rows = P.read_store(spark, store).select("address", "_time", "packet_id").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(kept, key=str)
    assert P.merge_points(spark, store, new) == 0 and _files(store) == second
    later = _rows(spark, [("c", DAY + dt.timedelta(days=9), 1), (None, DAY, 2)]).withColumn("arrival_seq", P.F.lit(1))
    assert P.merge_points(spark, store, later) == 2
    assert P.read_store(spark, store).count() == 6


def test_extracts_read_only_folders_of_the_window(spark, tmp_path):
    P.write_points(_rows(spark, [("a", DAY + dt.timedelta(days=n), n) for n in range(4)]), str(tmp_path / "store"))
    points = P.filter_series(P.read_points(spark, str(tmp_path / "store")), "nicla")
    found = P.time_range(points, dt.timedelta(hours=30), DAY + dt.timedelta(days=2, hours=1), date_col="date")
    assert sorted(r["packet_id"] for r in found.collect()) == [1, 2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "measurement" in filters and "date" in filters
