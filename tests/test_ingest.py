"""Message ingestion in batch and as a stream, on small invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bruisewatch.operators import decode as D
from bruisewatch.operators import devices as V
from bruisewatch.operators.curve import deformation_lookup, densify_curve
from bruisewatch.operators.points import write_points
from bruisewatch.plans import ingest
from bruisewatch.schemas import DEVICE_REGISTRY, MATERIAL_CURVES, PACKET_LOG, SENSOR_MESSAGES
from bruisewatch.streaming import jobs as S

T0 = dt.datetime(2024, 3, 1, 8)
READING = "2024-03-01 08:00:0{},{},1,2,3,4,5,6,0.5,0,0,1"


def _message(number, device, kind, payload):
    return number, f"nicla/{device}/{kind}", payload


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("A", "line_1", T0), ("B", "line_2", T0)], DEVICE_REGISTRY)


# Made up for the test: readings before, between and after assignments, a broken payload and strangers.
FIRST = [_message(1, "A", "movement_sensor_data", READING.format(1, 1)), _message(2, "A", "prod_line", "line_7,x"),
         _message(3, "A", "movement_sensor_data", READING.format(2, 2)), _message(4, "B", "movement_sensor_data", "broken"),
         _message(5, "a", "movement_sensor_data", READING.format(3, 3)), _message(6, "B", "status", "ok")]
LATER = [_message(7, "A", "movement_sensor_data", READING.format(4, 4)), _message(8, "B", "movement_sensor_data", READING.format(5, 5)),
         _message(9, "B", "prod_line", " line_9"), _message(10, "B", "movement_sensor_data", READING.format(6, 6))]
LAST = [_message(11, "A", "movement_sensor_data", READING.format(7, 7)), _message(12, "B", "movement_sensor_data", READING.format(8, 8))]
LINES = {1: "line_1", 3: "line_7", 7: "line_7", 8: "line_2", 10: " line_9", 11: "line_7", 12: " line_9"}


def test_messages_get_the_line_in_force(spark, registry):
    made = ingest.ingest_messages(spark.createDataFrame(FIRST + LATER + LAST, SENSOR_MESSAGES), registry)
    rows = made.where("reason is null").collect()
    assert {r["arrival_seq"]: r["production_line"] for r in rows} == LINES
    first = next(r for r in rows if r["arrival_seq"] == 1)
    assert (first["_time"], first["packet_id"], first["g_x"], first["a_z"], first["q_w"]) == (T0 + dt.timedelta(seconds=1), 1, 1, 6, 1)


def test_every_message_has_one_outcome(spark, registry):
    messages = spark.createDataFrame(FIRST + LATER + LAST, SENSOR_MESSAGES)
    found = {r["outcome"]: r["messages"] for r in ingest.message_outcomes(
        messages, registry, ingest.ingest_messages(messages, registry)).collect()}
    assert found == {"accepted": 7, "rejected": 1, "motion": 8, "ignored": 4}


def test_streamed_messages_keep_lines_across_batches_and_restarts(spark, registry, tmp_path):
    for wave in (FIRST, LATER, LAST):
        spark.createDataFrame(wave, SENSOR_MESSAGES).repartition(3).write.mode("append").parquet(str(tmp_path / "landing"))
        S.start_message_ingest(S.message_stream(spark, str(tmp_path / "landing")), registry, str(tmp_path / "out"),
                               str(tmp_path / "checkpoint")).awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out/points")).select("arrival_seq", "production_line").collect()
    assert sorted(map(tuple, rows)) == sorted(LINES.items())
    rejected = spark.read.parquet(str(tmp_path / "out/quarantine")).select("arrival_seq").collect()
    assert [r[0] for r in rejected] == [4]


def test_a_refreshed_registry_keeps_its_columns(spark, registry):
    rows = V.current_device_lines(spark.createDataFrame(FIRST, SENSOR_MESSAGES), registry).select(
        "address", "production_line", "registered_at", "assignments", "last_seq").collect()
    assert sorted(map(tuple, rows)) == [("A", "line_7", T0, 1, 2), ("B", "line_2", T0, 0, None)]


def test_gateway_readings_and_link_quality(spark, registry, tmp_path):
    packet = "{},G:164,0,0,A:4096,0,0,Q:1,0,0,0"
    log = [("A", T0 + dt.timedelta(seconds=n), packet.format(k)) for n, k in enumerate((0, 1, 4, 0))]
    log += [("A", T0, None), ("C", T0, packet.format(1)), ("B", T0, "junk")]
    frame = spark.createDataFrame(log, PACKET_LOG)
    rows = ingest.gateway_readings(frame, registry).collect()
    assert sorted((r["address"], r["production_line"], r["packet_id"]) for r in rows) == [("A", "line_1", k) for k in (0, 0, 1, 4)]
    assert {r["accel_x"] for r in rows} == {1.0}
    frame.write.parquet(str(tmp_path / "packet_log.parquet"))
    found = {r["address"]: tuple(r)[1:] for r in ingest.device_link_quality(spark, str(tmp_path)).collect()}
    assert found == {"A": (4, 1, 2, 2, pytest.approx(1 / 3)), "B": (0, 1, 0, 0, None), "C": (1, 0, 1, 0, 0.0)}


def test_a_wide_extract_has_each_point_of_the_window_once(spark, tmp_path):
    from test_points import _rows
    from bruisewatch.plans import points
    inside, before = T0 - dt.timedelta(hours=1), T0 - dt.timedelta(hours=7)
    stored = _rows(spark, [("A", inside, 1), ("A", inside, 1), ("A", before, 2), ("A", T0, 3), ("B", inside, 4), ("B", inside, 5)])
    write_points(stored, str(tmp_path / "points"))
    rows = points.export_points_wide(spark, str(tmp_path / "points"), measurement="nicla", now=T0).collect()
    assert [(r["address"], r["_time"], r["packet_id"], r["gyro_x"]) for r in rows] == [("A", inside, 1, 1.0)]


def _hit(number, device, second, g):
    return _message(number, device, "movement_sensor_data", f"2024-03-01 08:00:0{second},{number},0,0,0,0,0,{g * 4096},1,0,0,0")


# Made up for the test: hits of 4 and 5 g, one of them delivered again in the same wave and in each later one.
HITS = [[_hit(2, "A", 1, 4), (1, *_hit(2, "A", 1, 4)[1:]), _hit(3, "A", 2, 3), _message(4, "A", "prod_line", "line_5"), _hit(5, "x", 1, 9)],
        [(6, *_hit(2, "A", 1, 4)[1:]), _hit(7, "A", 3, 5), _message(8, "A", "movement_sensor_data", "broken")],
        [(9, *_hit(2, "A", 1, 4)[1:]), (10, *_hit(7, "A", 3, 5)[1:]), _hit(11, "B", 0, 4)]]
ALERTS = [(1, "A", "line_1", 4.0), (7, "A", "line_5", 5.0), (11, "B", "line_2", 4.0)]


@pytest.fixture(scope="module")
def curve(spark):
    return densify_curve(spark.createDataFrame([("variety_a", k, float(k), 10.0 * k) for k in range(4)], MATERIAL_CURVES))


@pytest.mark.parametrize("waves", [HITS, [sum(HITS, [])]])
def test_each_hard_hit_raises_one_alert(spark, registry, curve, tmp_path, waves):
    """However the messages fall into batches, and with a restart between all of them."""
    for wave in waves:
        spark.createDataFrame(wave, SENSOR_MESSAGES).write.mode("append").parquet(str(tmp_path / "landing"))
        S.start_impact_alerts(S.message_stream(spark, str(tmp_path / "landing")), registry, curve, str(tmp_path / "out"),
                              str(tmp_path / "checkpoint"), trigger=S.AVAILABLE).awaitTermination()
    rows = S.read_alerts(spark, str(tmp_path / "out")).orderBy("arrival_seq").collect()
    assert [(r["arrival_seq"], r["address"], r["production_line"], r["magnitude"]) for r in rows] == ALERTS
    assert [r["force_n"] for r in rows] == pytest.approx([m * 9.806 * 0.2 for *_, m in ALERTS])
    assert [r["deformation_mm"] for r in rows] == pytest.approx([1.0, 1.0, 1.0])


def test_alerts_keep_coming_until_stopped(spark, registry, curve, tmp_path):
    (tmp_path / "landing").mkdir()
    query = S.start_impact_alerts(S.message_stream(spark, str(tmp_path / "landing")), registry, curve, str(tmp_path / "out"),
                                  str(tmp_path / "checkpoint"), interval="200 milliseconds")
    try:
        for n, wave in enumerate(HITS, 1):
            spark.createDataFrame(wave, SENSOR_MESSAGES).write.mode("append").parquet(str(tmp_path / "landing"))
            query.processAllAvailable()
            assert S.read_alerts(spark, str(tmp_path / "out")).count() == n
        assert query.isActive
    finally:
        query.stop()


def test_a_curve_that_dips_is_refused(spark):
    knots = [("variety_a", k, float(k), f) for k, f in enumerate([0.0, 5.0, 9.0, 7.0, 12.0])]
    points = densify_curve(spark.createDataFrame(knots, MATERIAL_CURVES))
    with pytest.raises(ValueError, match="falls before"):
        deformation_lookup(spark.createDataFrame([(8.0,)], "force_n double"), points, "variety_a")


def test_numbers_beyond_their_type_are_rejected(spark):
    values = "G:1,2,3,A:4,5,6,Q:1,0,0,0"
    payloads = [f"99999999999999999999,{values}", f"7,99999999999,{values}", f"7,-50,{values}", f"8,{values}"]
    log = spark.createDataFrame([("A", T0, p) for p in payloads], PACKET_LOG)
    assert [r["packet_id"] for r in D.decode_packets(log).collect()] == [8]
    assert [r["rssi"] for r in D.decode_legacy_packets(log).collect()] == [-50]
    assert sorted((r["payload"], r["reason"]) for r in D.rejected_packets(log).collect()) == [(p, "value") for p in sorted(payloads[:2])]


def test_streamed_readings_reach_every_sink_once(spark, registry, tmp_path):
    """With a restart between two waves of made-up packets."""
    packet = "{},G:164,0,0,A:4096,0,0,Q:1,0,0,0"
    landing, seen = str(tmp_path / "landing"), []
    for wave in ([("A", 1), ("B", 2), ("x", 3)], [("A", 4)]):
        rows = [(device, T0 + dt.timedelta(seconds=n), packet.format(n)) for device, n in wave]
        spark.createDataFrame(rows, PACKET_LOG).write.mode("append").parquet(landing)
        readings = S.reading_stream(S.packet_stream(spark, landing), registry)
        S.start_to_csv(readings, str(tmp_path / "csv"), str(tmp_path / "c1")).awaitTermination()
        S.start_fan_out(readings, str(tmp_path / "sinks"), str(tmp_path / "c2")).awaitTermination()
        seen += [(device, n) for device, n in wave if device != "x"]
    csv = spark.read.options(**S.CSV_OPTIONS).csv(str(tmp_path / "csv"))
    points = spark.read.parquet(str(tmp_path / "sinks/points"))
    copies = spark.read.options(**S.CSV_OPTIONS).csv(str(tmp_path / "sinks/csv"))
    for sink in (csv, points, copies):
        assert sorted((r[0], int(r[1])) for r in sink.select("address", "packet_id").collect()) == sorted(seen)
    assert {(float(r[0]), float(r[1])) for r in csv.select("gyro_x", "accel_x").collect()} == {(10.0, 1.0)}
    messages = spark.read.parquet(str(tmp_path / "sinks/messages")).select("topic", "payload").collect()
    assert sorted((r["topic"].split("/")[1], int(r["payload"].split(",")[1])) for r in messages) == sorted(seen)
