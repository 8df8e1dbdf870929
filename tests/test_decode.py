"""Packet and message decoding on hand-made payloads (made up for the tests)."""

import datetime as dt

from bruisewatch.operators import decode as D

T = dt.datetime(2024, 3, 4, 8, 0, 0)
GOOD = "7,G:164.00,0.00,-82.00,A:4096.00,0.00,0.00,Q:0.00,0.00,0.00,1.00"


def _log(spark, payloads):
    return spark.createDataFrame([("02:10:00:00:00:01", T, p) for p in payloads],
                                 "address string, received_at timestamp_ntz, payload string")


def test_packet_acceptance(spark):
    log = _log(spark, [GOOD + "xyz", " " + GOOD, GOOD.replace("-82.00", "1.2.3"), None,
                       "7,-60," + GOOD[2:], "junk"])
    got = D.decode_packets(log).collect()
    assert len(got) == 1 and got[0]["packet_id"] == 7 and got[0]["a_x"] == 4096.0
    legacy = D.decode_legacy_packets(log).collect()
    assert len(legacy) == 1 and legacy[0]["rssi"] == -60
    reasons = sorted((r["payload"] or "", r["reason"]) for r in D.rejected_packets(log).collect())
    assert [r for _, r in reasons] == sorted(["pattern", "value", "null", "pattern"]) or \
        sorted(r for _, r in reasons) == ["null", "pattern", "pattern", "value"]


def test_accepted_plus_rejected_is_input(spark):
    log = _log(spark, [GOOD, GOOD + ",9", None, "1,G:1,2", "7,-60," + GOOD[2:], GOOD.replace("7,", "7.5,")])
    acc = D.decode_packets(log).count() + D.decode_legacy_packets(log).count()
    assert acc + D.rejected_packets(log).count() == log.count()


def test_message_checks_in_order(spark):
    topic = "nicla/02:10:00:00:00:01/movement_sensor_data"
    fields = "7,164,0,-82,4096,0,0,0,0,0,1"
    rows = [(1, topic, "2024-03-01 08:00:00," + fields),          # whole second: accepted
            (2, topic, "2024-03-01 08:00:00.25," + fields + ",x"),  # 13 fields: accepted
            (3, topic, "2024-03-01 08:00:00.25,7,164,0"),           # too few fields
            (4, topic, "2024-03-01T08:00:00.25," + fields),         # T separator
            (5, topic, "2024-03-01 08:00:00.25,x," + fields[2:]),   # bad counter
            (6, topic, "2024-03-01 08:00:00.25,7,1.2.3," + fields[6:]),  # bad value
            (7, "nicla/02:10:00:00:00:01/prod_line", "line_1")]
    msgs = [(a, b, c) for a, b, c in rows]
    df = spark.createDataFrame(msgs, "arrival_seq long, topic string, payload string")
    ok = {r["arrival_seq"]: r for r in D.decode_motion_messages(df).collect()}
    assert sorted(ok) == [1, 2]
    assert ok[1]["_time"] == dt.datetime(2024, 3, 1, 8, 0, 0)
    assert ok[2]["_time"] == dt.datetime(2024, 3, 1, 8, 0, 0, 250000)
    bad = {r["arrival_seq"]: r["reason"] for r in D.rejected_messages(df).collect()}
    assert bad == {3: "fields", 4: "time", 5: "counter", 6: "value"}


def test_encode_then_decode_round_trip(spark):
    log = _log(spark, [GOOD])
    decoded = D.decode_packets(log)
    msgs = D.encode_messages(decoded).selectExpr("1L as arrival_seq", "topic", "payload")
    back = D.decode_motion_messages(msgs).first()
    assert back["_time"] == T and back["packet_id"] == 7 and back["g_x"] == 164.0 and back["q_w"] == 1.0
