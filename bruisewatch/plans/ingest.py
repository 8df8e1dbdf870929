"""Ingestion jobs: gateway packet logs and landed broker messages.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs whose work
includes a sink (point store, recording CSVs, quarantine) write it under a
fresh folder of the session's shared checkpoint folder and return a scan of
what they wrote, which also cuts the lineage of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bruisewatch.functions import motion as M
from bruisewatch.functions.text import LINE_KIND, MOTION_KIND, PACKET_PATTERN, packet_fields, topic_address
from bruisewatch.operators import decode as D
from bruisewatch.operators import devices as V
from bruisewatch.operators.curve import DEFAULT_CURVE, deformation_lookup
from bruisewatch.operators.points import write_points
from bruisewatch.operators.recordings import calibrate
from bruisewatch.schemas import CHANNELS, POINT_FIELDS, SHORT_TO_LONG
from bruisewatch.session import run_dir
from bruisewatch.sources.files import write_csv
from bruisewatch.sources.tables import read_table

MEASUREMENT = "nicla"
# A hit above this magnitude (g), the limit of the highest impact class, raises an alert.
HARD_HIT_G = max(M.IMPACT_THRESHOLDS)
ALERT_COLUMNS = ["arrival_seq", "address", "production_line", "_time", "packet_id", "magnitude", "force_n", "deformation_mm"]
POINT_COLUMNS = ["measurement", "address", "production_line", "_time", "packet_id", *POINT_FIELDS]


def _log(spark, data_dir):
    return read_table(spark, data_dir, "packet_log")


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "sensor_messages")


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "device_registry")


# ---- gateway packets -------------------------------------------------------

def decode_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-layout gateway packets decoded to a counter and ten raw values."""
    return D.decode_packets(_log(spark, data_dir))


def decode_legacy_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy gateway packets with their signed RSSI."""
    return D.decode_legacy_packets(_log(spark, data_dir))


def rejected_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets that decode in neither layout, with a reason."""
    return D.rejected_packets(_log(spark, data_dir)).select("address", "received_at", "payload", "reason")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbound motion messages built from decoded gateway packets."""
    return D.encode_messages(D.decode_packets(_log(spark, data_dir)))


def known_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every packet with whether its device is registered."""
    out = V.known_devices(_log(spark, data_dir), _registry(spark, data_dir))
    return out.select("address", "received_at", "payload", "registered")


def attach_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets of registered devices with their configured production line."""
    out = V.attach_line(_log(spark, data_dir), _registry(spark, data_dir))
    return out.select("address", "received_at", "payload", "production_line")


def device_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertised radio name of each registered device."""
    return V.device_names(_registry(spark, data_dir))


def _distinct_log(spark, data_dir):
    return _log(spark, data_dir).distinct()


def packet_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link sessions per device with packets received and missing."""
    decoded = D.decode_packets(_distinct_log(spark, data_dir))
    return V.packet_sessions(decoded).select("address", "session", "first_time", "last_time",
                                             "received", "missing")


def device_link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: packets accepted and rejected, sessions and packets lost."""
    log = D.with_packet_decode(_distinct_log(spark, data_dir))
    counts = log.groupBy("address").agg(F.sum(F.col("accepted").cast("long")).alias("accepted"),
                                        F.sum((~F.col("accepted")).cast("long")).alias("rejected"))
    decoded = log.where("accepted").select("address", "received_at", "packet_id")
    sessions = V.packet_sessions(decoded).groupBy("address").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("missing").alias("missing"))
    out = counts.join(sessions, "address", "left").select(
        "address", "accepted", "rejected", F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"))
    total = F.col("accepted") + F.col("missing")
    return out.withColumn("loss_rate", F.when(total > 0, F.col("missing") / total))


def legacy_rssi_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal strength reported by legacy packets, per device."""
    legacy = D.decode_legacy_packets(_distinct_log(spark, data_dir))
    return legacy.groupBy("address").agg(F.count(F.lit(1)).alias("packets"), F.avg("rssi").alias("mean_rssi"),
                                         F.min("rssi").alias("min_rssi"), F.max("rssi").alias("max_rssi"))


def gateway_readings(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Decoded, calibrated readings of registered devices, tagged with their line.

    Time is the gateway's ``received_at``; gyro in degrees/s, acceleration
    in g, quaternions unchanged.
    """
    decoded = D.decode_packets(log, finite=True)
    tagged = V.attach_line(decoded, registry)
    readings = tagged.select("address", "production_line", F.col("received_at").alias("_time"),
                             "packet_id", *[F.col(s).alias(l) for s, l in SHORT_TO_LONG.items()])
    return calibrate(readings)


def gateway_packet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch gateway job: readings to recording CSVs per device, rejects to a quarantine."""
    log, registry = _log(spark, data_dir), _registry(spark, data_dir)
    out = run_dir(spark, "gateway_packet_ingest")
    quarantine = D.with_packet_decode(log, finite=True).where(~F.col("accepted"))
    fields = packet_fields(F.col("payload"), PACKET_PATTERN)
    reason = (F.when(F.col("payload").isNull(), F.lit("null"))
              .when(fields.isNull(), F.lit("pattern")).otherwise(F.lit("value")))
    write_csv(quarantine.select("address", "received_at", "payload", reason.alias("reason")),
              f"{out}/quarantine")
    readings = gateway_readings(log, registry)
    readings.write.parquet(f"{out}/readings")
    saved = spark.read.schema(readings.schema).parquet(f"{out}/readings")
    write_csv(saved.select("address", "_time", "packet_id", *CHANNELS), f"{out}/recordings",
              partition_by=["address"])
    return saved


# ---- broker messages -----------------------------------------------------

def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and device address of every landed message."""
    return D.route_messages(_messages(spark, data_dir)).select("arrival_seq", "address", "kind")


def decode_motion_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded motion messages; those that do not decode go to a quarantine with the reason."""
    messages = _messages(spark, data_dir)
    D.rejected_messages(messages).write.parquet(f"{run_dir(spark, 'decode_motion_messages')}/quarantine")
    return D.decode_motion_messages(messages)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motion messages that do not decode, with the first failing check."""
    return D.rejected_messages(_messages(spark, data_dir))


def decode_line_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production-line labels from line assignment messages."""
    return D.decode_line_assignments(_messages(spark, data_dir))


def line_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each motion message with the line last assigned to its device before it."""
    msgs = _messages(spark, data_dir)
    motion_or_line = msgs.where(F.col("topic").contains(MOTION_KIND) | F.col("topic").contains(LINE_KIND))
    return V.line_as_of(motion_or_line).select("arrival_seq", "address", "line")


def unregistered_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices in message topics that the registry lacks."""
    return V.unregistered_devices(_messages(spark, data_dir), _registry(spark, data_dir))


def current_device_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry refreshed with every device's latest line assignment, saved as a new table."""
    refreshed = V.current_device_lines(_messages(spark, data_dir), _registry(spark, data_dir))
    path = f"{run_dir(spark, 'device_registry')}/registry"
    refreshed.write.parquet(path)
    return spark.read.schema(refreshed.schema).parquet(path).select(
        "address", "production_line", "assignments", "last_seq")


def ingest_messages(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Motion messages of registered devices, decoded and tagged with their line.

    Returns every motion message of a registered device with ``reason`` (null
    when it decodes) and ``production_line``: the latest earlier assignment,
    else the registry line.
    """
    routed = messages.withColumn("address", topic_address(F.col("topic")))
    reg = registry.select("address", F.col("production_line").alias("_registered_line"))
    known = routed.join(reg, "address", "inner")
    relevant = known.where(F.col("topic").contains(MOTION_KIND) | F.col("topic").contains(LINE_KIND))
    tagged = V.line_as_of(relevant.drop("address"), initial=F.col("_registered_line"), width=V.arrival_width(messages))
    motion = D.with_motion_decode(tagged.where(~F.col("topic").contains(LINE_KIND)))
    return motion.withColumns({"measurement": F.lit(MEASUREMENT), "production_line": F.col("line")})


def message_outcomes(messages: DataFrame, registry: DataFrame, ingested: DataFrame) -> DataFrame:
    """How many ``messages`` had each ``outcome``.

    Every message is ``motion`` of a registered device or ``ignored``. What
    :func:`ingest_messages` made of the former is ``accepted`` or ``rejected``.
    """
    topic = F.col("topic")
    motion = F.col("registered") & topic.contains(MOTION_KIND) & ~topic.contains(LINE_KIND)
    read = V.known_devices(messages.select("topic", topic_address(topic).alias("address")), registry)
    return (read.select(F.when(motion, "motion").otherwise("ignored").alias("outcome"))
            .unionByName(ingested.select(F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome")))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("messages")))


def message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch broker job: tagged motion points for registered devices.

    Writes the points partitioned by measurement and date, the rejected
    motion payloads to a quarantine and the number of messages by outcome,
    then returns the points written.
    """
    msgs, registry = _messages(spark, data_dir), _registry(spark, data_dir)
    ingested = ingest_messages(msgs, registry)
    out = run_dir(spark, "message_ingest")
    ingested.write.parquet(f"{out}/staged")
    staged = spark.read.schema(ingested.schema).parquet(f"{out}/staged")
    staged.where(F.col("reason").isNotNull()).select("arrival_seq", "topic", "payload", "reason") \
        .write.parquet(f"{out}/quarantine")
    message_outcomes(msgs, registry, staged).write.parquet(f"{out}/outcomes")
    write_points(staged.where(F.col("reason").isNull()).select("arrival_seq", *POINT_COLUMNS), f"{out}/points")
    return spark.read.parquet(f"{out}/points").select("arrival_seq", *POINT_COLUMNS)


def hard_hits(motion: DataFrame, limit_g: float = HARD_HIT_G) -> DataFrame:
    """Decoded motion messages with a ``magnitude`` in g above the limit."""
    return motion.withColumn("magnitude", M.accel_magnitude_g("a_x", "a_y", "a_z")).where(F.col("magnitude") > limit_g)


def impact_alerts(ingested: DataFrame, curve_points: DataFrame, curve_id: str = DEFAULT_CURVE,
                  limit_g: float = HARD_HIT_G) -> DataFrame:
    """One alert for each hard hit among ingested messages, with its force and deformation.

    ``ingested`` comes from :func:`ingest_messages` and holds no redeliveries.
    """
    hits = hard_hits(ingested.where(F.col("reason").isNull()), limit_g).withColumn("force_n", M.impact_force("magnitude"))
    return deformation_lookup(hits, curve_points, curve_id).select(*ALERT_COLUMNS)


def line_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and day, ingested readings in each impact class and devices contributing."""
    ingested = ingest_messages(_messages(spark, data_dir), _registry(spark, data_dir))
    ok = ingested.where(F.col("reason").isNull())
    ok = ok.withColumns({"day": F.to_date("_time"),
                         "impact": M.impact_class(M.accel_magnitude_g("a_x", "a_y", "a_z"))})
    return ok.groupBy("production_line", "day", "impact").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("address").alias("devices"))


# ---- reference SQL (DuckDB) stating what some of these jobs return --------------

_LOOSE = r"^[0-9.\-]+,G:[0-9.\-]+,[0-9.\-]+,[0-9.\-]+,A:[0-9.\-]+,[0-9.\-]+,[0-9.\-]+,Q:[0-9.\-]+,[0-9.\-]+,[0-9.\-]+,[0-9.\-]+"
_LOOSE_LEGACY = r"^[0-9.\-]+,-?[0-9]+,G:[0-9.\-]+,[0-9.\-]+,[0-9.\-]+,A:[0-9.\-]+,[0-9.\-]+,[0-9.\-]+,Q:[0-9.\-]+,[0-9.\-]+,[0-9.\-]+,[0-9.\-]+"
_DEC = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

DECODE_PACKETS_SQL = f"""
WITH p AS (
  SELECT address, received_at, payload,
         string_split(regexp_replace(regexp_extract(payload, '{_LOOSE}', 0), '[GAQ]:', '', 'g'), ',') AS f
  FROM packet_log
  WHERE payload IS NOT NULL AND regexp_extract(payload, '{_LOOSE}', 0) <> '')
SELECT address, received_at, CAST(f[1] AS BIGINT) AS packet_id,
       CAST(f[2] AS DOUBLE) AS g_x, CAST(f[3] AS DOUBLE) AS g_y, CAST(f[4] AS DOUBLE) AS g_z,
       CAST(f[5] AS DOUBLE) AS a_x, CAST(f[6] AS DOUBLE) AS a_y, CAST(f[7] AS DOUBLE) AS a_z,
       CAST(f[8] AS DOUBLE) AS q_x, CAST(f[9] AS DOUBLE) AS q_y, CAST(f[10] AS DOUBLE) AS q_z,
       CAST(f[11] AS DOUBLE) AS q_w
FROM p
WHERE regexp_full_match(f[1], '-?[0-9]+')
  AND len(list_filter(f[2:11], lambda x: NOT regexp_full_match(x, '{_DEC}'))) = 0
"""

REJECTED_PACKETS_SQL = f"""
WITH p AS (
  SELECT address, received_at, payload,
         string_split(regexp_replace(regexp_extract(payload, '{_LOOSE}', 0), '[GAQ]:', '', 'g'), ',') AS c,
         string_split(regexp_replace(regexp_extract(payload, '{_LOOSE_LEGACY}', 0), '[GAQ]:', '', 'g'), ',') AS l,
         regexp_extract(payload, '{_LOOSE}', 0) <> '' AS cm,
         regexp_extract(payload, '{_LOOSE_LEGACY}', 0) <> '' AS lm
  FROM packet_log),
q AS (
  SELECT *, cm AND regexp_full_match(c[1], '-?[0-9]+')
              AND len(list_filter(c[2:11], lambda x: NOT regexp_full_match(x, '{_DEC}'))) = 0 AS c_ok,
            lm AND regexp_full_match(l[1], '-?[0-9]+') AND regexp_full_match(l[2], '-?[0-9]+')
              AND len(list_filter(l[3:12], lambda x: NOT regexp_full_match(x, '{_DEC}'))) = 0 AS l_ok
  FROM p)
SELECT address, received_at, payload,
       CASE WHEN payload IS NULL THEN 'null' WHEN NOT cm AND NOT lm THEN 'pattern' ELSE 'value' END AS reason
FROM q
WHERE payload IS NULL OR NOT (coalesce(c_ok, false) OR coalesce(l_ok, false))
"""

_MOTION = """
  SELECT arrival_seq, topic, payload, string_split(payload, ',') AS f
  FROM sensor_messages
  WHERE contains(topic, 'movement_sensor_data') AND NOT contains(topic, 'prod_line')
"""
_MOTION_REASON = r"""
  CASE WHEN len(f) < 12 THEN 'fields'
       WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            OR TRY_CAST(f[1] AS TIMESTAMP) IS NULL THEN 'time'
       WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') THEN 'counter'
       WHEN len(list_filter(f[3:12], lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) > 0
            THEN 'value'
  END"""

REJECTED_MESSAGES_SQL = f"""
WITH m AS ({_MOTION}), r AS (SELECT *, {_MOTION_REASON} AS reason FROM m)
SELECT arrival_seq, topic, payload, reason FROM r WHERE reason IS NOT NULL
"""

DECODE_MOTION_MESSAGES_SQL = f"""
WITH m AS ({_MOTION}), r AS (SELECT *, {_MOTION_REASON} AS reason FROM m)
SELECT arrival_seq, string_split(topic, '/')[2] AS address, CAST(f[1] AS TIMESTAMP) AS _time,
       CAST(f[2] AS BIGINT) AS packet_id,
       CAST(f[3] AS DOUBLE) AS g_x, CAST(f[4] AS DOUBLE) AS g_y, CAST(f[5] AS DOUBLE) AS g_z,
       CAST(f[6] AS DOUBLE) AS a_x, CAST(f[7] AS DOUBLE) AS a_y, CAST(f[8] AS DOUBLE) AS a_z,
       CAST(f[9] AS DOUBLE) AS q_x, CAST(f[10] AS DOUBLE) AS q_y, CAST(f[11] AS DOUBLE) AS q_z,
       CAST(f[12] AS DOUBLE) AS q_w
FROM r WHERE reason IS NULL
"""

ROUTE_MESSAGES_SQL = """
SELECT arrival_seq,
       CASE WHEN len(string_split(topic, '/')) >= 2 THEN string_split(topic, '/')[2] END AS address,
       CASE WHEN contains(topic, 'prod_line') THEN 'prod_line'
            WHEN contains(topic, 'movement_sensor_data') THEN 'movement_sensor_data' ELSE 'other' END AS kind
FROM sensor_messages
"""

DECODE_LINE_ASSIGNMENTS_SQL = """
SELECT arrival_seq, string_split(topic, '/')[2] AS address, string_split(payload, ',')[1] AS line
FROM sensor_messages WHERE contains(topic, 'prod_line')
"""

LINE_AS_OF_SQL = """
WITH m AS (
  SELECT arrival_seq, topic, string_split(topic, '/')[2] AS address,
         CASE WHEN contains(topic, 'prod_line') THEN string_split(payload, ',')[1] END AS label
  FROM sensor_messages
  WHERE contains(topic, 'prod_line') OR contains(topic, 'movement_sensor_data')),
t AS (
  SELECT *, last_value(label IGNORE NULLS) OVER (PARTITION BY address ORDER BY arrival_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM m)
SELECT arrival_seq, address, coalesce(prior, 'test') AS line FROM t WHERE NOT contains(topic, 'prod_line')
"""

UNREGISTERED_DEVICES_SQL = """
WITH m AS (SELECT string_split(topic, '/')[2] AS address, arrival_seq FROM sensor_messages
           WHERE len(string_split(topic, '/')) >= 2)
SELECT address, count(*) AS messages, min(arrival_seq) AS first_seq, max(arrival_seq) AS last_seq
FROM m WHERE address NOT IN (SELECT address FROM device_registry) GROUP BY address
"""

CURRENT_DEVICE_LINES_SQL = """
WITH a AS (SELECT string_split(topic, '/')[2] AS address, arrival_seq, string_split(payload, ',')[1] AS label
           FROM sensor_messages WHERE contains(topic, 'prod_line')),
l AS (SELECT address, arg_max(label, arrival_seq) AS label, count(*) AS n, max(arrival_seq) AS last_seq
      FROM a GROUP BY address)
SELECT r.address, coalesce(l.label, r.production_line) AS production_line, coalesce(l.n, 0) AS assignments,
       l.last_seq
FROM device_registry r LEFT JOIN l USING (address)
"""

KNOWN_DEVICES_SQL = """
SELECT address, received_at, payload, address IN (SELECT address FROM device_registry) AS registered
FROM packet_log
"""

DEVICE_NAMES_SQL = """
SELECT address, 'Tag-' || right(replace(upper(address), ':', ''), 4) AS name FROM device_registry
"""

PACKET_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM packet_log),
p AS (
  SELECT address, received_at,
         string_split(regexp_replace(regexp_extract(payload, '{_LOOSE}', 0), '[GAQ]:', '', 'g'), ',') AS f
  FROM d WHERE payload IS NOT NULL AND regexp_extract(payload, '{_LOOSE}', 0) <> ''),
ok AS (SELECT address, received_at, CAST(f[1] AS BIGINT) AS packet_id FROM p
       WHERE regexp_full_match(f[1], '-?[0-9]+')
         AND len(list_filter(f[2:11], lambda x: NOT regexp_full_match(x, '{_DEC}'))) = 0),
s AS (SELECT *, CASE WHEN lag(packet_id) OVER w IS NULL OR packet_id <= lag(packet_id) OVER w THEN 1 ELSE 0 END AS st
      FROM ok WINDOW w AS (PARTITION BY address ORDER BY received_at, packet_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY address ORDER BY received_at, packet_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS session FROM s)
SELECT address, CAST(session AS INTEGER) AS session, min(received_at) AS first_time, max(received_at) AS last_time,
       count(*) AS received, max(packet_id) - min(packet_id) + 1 - count(*) AS missing
FROM n GROUP BY address, session
"""
