"""Decoding of gateway packets and broker messages, and their encoders.

Every decoder is stateless, so the same function runs on a batch table or a
stream. Decoders never convert units; calibration is a separate step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bruisewatch.functions.motion import format_2dp
from bruisewatch.functions.text import (
    DECIMAL, INTEGER, LEGACY_PACKET_PATTERN, LINE_KIND, MOTION_KIND, PACKET_PATTERN,
    STRICT_LEGACY_PACKET, STRICT_PACKET, as_message_time, line_label, packet_fields, topic_address,
)
from bruisewatch.schemas import POINT_FIELDS

ENVELOPE = ["address", "received_at"]


def _reads(payload: Column, legacy: bool) -> Column:
    """Whether a packet has the layout and each field reads as its type; a number too large for it does not."""
    ok = payload.rlike(STRICT_LEGACY_PACKET if legacy else STRICT_PACKET)
    ok = ok & F.split_part(payload, F.lit(","), F.lit(1)).try_cast("long").isNotNull()
    if legacy:
        ok = ok & F.split_part(payload, F.lit(","), F.lit(2)).try_cast("int").isNotNull()
    return F.coalesce(ok, F.lit(False))


def with_packet_decode(log: DataFrame, legacy: bool = False, finite: bool = False,
                       prefix: str = "") -> DataFrame:
    """Add the decoded counter and values and an ``accepted`` flag.

    ``accepted`` is true when the payload matches the layout and every field
    reads as its type (with ``finite``, values must also be finite). The
    check needs only the payload, so it stays cheap when Spark pushes a filter on it
    down to the scan.
    """
    pattern = LEGACY_PACKET_PATTERN if legacy else PACKET_PATTERN
    first = 3 if legacy else 2
    staged = log.withColumn("_fields", packet_fields(F.col("payload"), pattern))
    staged = staged.withColumn("_vals", F.transform(F.slice("_fields", first, 10),
                                                    lambda x: x.try_cast("double")))
    ok = _reads(F.col("payload"), legacy)
    if finite:
        ok = ok & F.coalesce(F.forall("_vals", lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))),
                             F.lit(False))
    cols = {f"{prefix}packet_id": F.get("_fields", 0).try_cast("long"),
            **{f"{prefix}{n}": F.get("_vals", i) for i, n in enumerate(POINT_FIELDS)}}
    if legacy:
        cols[f"{prefix}rssi"] = F.get("_fields", 1).try_cast("int")
    return staged.withColumns({**cols, f"{prefix}accepted": ok}).drop("_fields", "_vals")


def decode_packets(log: DataFrame, finite: bool = False) -> DataFrame:
    """Accepted current-layout packets: envelope, counter and ten raw values."""
    d = with_packet_decode(log, legacy=False, finite=finite)
    return d.where("accepted").select(*ENVELOPE, "packet_id", *POINT_FIELDS)


def decode_legacy_packets(log: DataFrame) -> DataFrame:
    """Accepted legacy packets, with the signed RSSI after the counter."""
    d = with_packet_decode(log, legacy=True)
    return d.where("accepted").select(*ENVELOPE, "packet_id", "rssi", *POINT_FIELDS)


def with_reject_reason(log: DataFrame) -> DataFrame:
    """Add ``reason``: why a payload decodes in neither layout ('null',
    'pattern' or 'value'), or null when one layout accepts it."""
    payload = F.col("payload")
    matched = payload.rlike(PACKET_PATTERN) | payload.rlike(LEGACY_PACKET_PATTERN)
    accepted = _reads(payload, legacy=False) | _reads(payload, legacy=True)
    reason = (F.when(payload.isNull(), F.lit("null"))
              .when(~matched, F.lit("pattern"))
              .when(accepted, F.lit(None))
              .otherwise(F.lit("value")))
    return log.withColumn("reason", reason)


def rejected_packets(log: DataFrame) -> DataFrame:
    """Packets that decode in neither layout, with the reason."""
    return with_reject_reason(log).where(F.col("reason").isNotNull())


def route_messages(messages: DataFrame) -> DataFrame:
    """Address from the topic and message kind: 'prod_line', 'movement_sensor_data' or 'other'."""
    topic = F.col("topic")
    kind = (F.when(topic.contains(LINE_KIND), F.lit(LINE_KIND))
            .when(topic.contains(MOTION_KIND), F.lit(MOTION_KIND)).otherwise(F.lit("other")))
    return messages.withColumns({"address": topic_address(topic), "kind": kind})


def with_motion_decode(messages: DataFrame) -> DataFrame:
    """Add the motion fields and ``reason`` (null when the payload decodes).

    Reasons, in order of checking: 'fields' (fewer than 12), 'time', 'counter'
    and 'value'. Extra fields are ignored.
    """
    staged = messages.withColumn("_fields", F.split(F.col("payload"), ",", -1))
    fields = F.col("_fields")
    values_text = F.slice(fields, 3, 10)
    staged = staged.withColumns({
        "_time": as_message_time(F.get(fields, 0)),
        "packet_id": F.when(F.get(fields, 1).rlike(INTEGER), F.get(fields, 1).try_cast("long")),
        "_values_ok": F.forall(values_text, lambda x: x.rlike(DECIMAL)),
        "_vals": F.transform(values_text, lambda x: x.try_cast("double")),
    })
    reason = (F.when(F.col("payload").isNull() | (F.size(fields) < 12), F.lit("fields"))
              .when(F.col("_time").isNull(), F.lit("time"))
              .when(F.col("packet_id").isNull(), F.lit("counter"))
              .when(~F.col("_values_ok"), F.lit("value")))
    staged = staged.withColumns({**{n: F.get("_vals", i) for i, n in enumerate(POINT_FIELDS)},
                                 "reason": reason})
    return staged.drop("_fields", "_vals", "_values_ok")


def motion_messages(messages: DataFrame) -> DataFrame:
    """Messages of the motion kind (topics with 'movement_sensor_data' and not 'prod_line')."""
    topic = F.col("topic")
    return messages.where(topic.contains(MOTION_KIND) & ~topic.contains(LINE_KIND))


def decode_motion_messages(messages: DataFrame) -> DataFrame:
    """Accepted motion messages: address, time, counter and ten raw values."""
    d = with_motion_decode(motion_messages(messages)).withColumn("address", topic_address(F.col("topic")))
    return d.where(F.col("reason").isNull()).select("arrival_seq", "address", "_time", "packet_id",
                                                    *POINT_FIELDS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Motion messages that do not decode, with the first failing check."""
    d = with_motion_decode(motion_messages(messages))
    return d.where(F.col("reason").isNotNull()).select("arrival_seq", "topic", "payload", "reason")


def decode_line_assignments(messages: DataFrame) -> DataFrame:
    """Line assignments: address and the label before the payload's first comma."""
    a = messages.where(F.col("topic").contains(LINE_KIND))
    return a.select("arrival_seq", topic_address(F.col("topic")).alias("address"),
                    line_label(F.col("payload")).alias("line"))


def encode_messages(readings: DataFrame, prefix: str = "nicla") -> DataFrame:
    """Outbound motion messages: topic and 12-field payload of each reading."""
    topic = F.concat(F.lit(f"{prefix}/"), F.col("address"), F.lit(f"/{MOTION_KIND}"))
    payload = F.concat_ws(",", F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                          F.col("packet_id").cast("string"), *[format_2dp(c) for c in POINT_FIELDS])
    return readings.select("address", "received_at", topic.alias("topic"), payload.alias("payload"))
