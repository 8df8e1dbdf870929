"""Continuous ingestion with Structured Streaming.

Sources are landing folders of Parquet files (any DataFrame with the same
schema from another source fits as well). Every sink is checkpointed:
file sinks commit through their own log, and ``foreachBatch`` sinks write
each micro-batch into a folder named by its batch id with overwrite, so a
retried batch replaces its own output instead of adding to it.

A stream processes what has landed and stops, or keeps running when it gets
another trigger, such as ``{"processingTime": "10 seconds"}``. All functions
return the started query.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from bruisewatch.functions.text import LINE_KIND
from bruisewatch.operators import decode as D
from bruisewatch.operators.curve import DEFAULT_CURVE
from bruisewatch.operators.devices import latest_assignments
from bruisewatch.operators.points import write_points
from bruisewatch.plans.ingest import (
    ALERT_COLUMNS, HARD_HIT_G, MEASUREMENT, POINT_COLUMNS, gateway_readings, hard_hits, impact_alerts, ingest_messages,
)
from bruisewatch.schemas import CHANNELS, PACKET_LOG, POINT_FIELDS, SENSOR_MESSAGES
from bruisewatch.sources.files import CSV_OPTIONS

RECORDING_COLUMNS = ["_time", "packet_id", *CHANNELS]


#: Process all that has landed, then stop.
AVAILABLE = {"availableNow": True}


def read_landing(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``path``, oldest first, all new ones at once unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def packet_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return read_landing(spark, path, PACKET_LOG, files_per_batch)


def message_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return read_landing(spark, path, SENSOR_MESSAGES, files_per_batch)


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", checkpoint).outputMode("append").trigger(**(trigger or AVAILABLE))


def reading_stream(packets: DataFrame, registry: DataFrame) -> DataFrame:
    """Decoded, calibrated readings of registered devices (stream-static join).

    Time is the packet's ``received_at``, never the processing time.
    """
    return gateway_readings(packets, registry)


def start_to_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = (),
                     trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to Parquet files."""
    writer = _writer(df, checkpoint, trigger).format("parquet")
    return (writer.partitionBy(*partition_by) if partition_by else writer).start(path)


def start_to_csv(readings: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append readings to recording CSVs, one folder per device.

    Every reading is written as it arrives; the header and microsecond time
    format match the batch exports.
    """
    return (_writer(readings.select("address", *RECORDING_COLUMNS), checkpoint, trigger).format("csv")
            .options(**CSV_OPTIONS).partitionBy("address").start(path))


# ---- messages, with each device's production line as state ----------------------

def _tagged_batch(batch: DataFrame, batch_id: int, registry: DataFrame, base: str) -> DataFrame:
    """Ingest one micro-batch's messages and save every assigned device's line after it.

    The lines after the batch before are its state, a row for each device, so
    a retried batch starts from the same lines. Messages are tagged by the same
    joins as in the batch job: no task holds all messages of a device.
    """
    new = latest_assignments(batch).where(F.col("label").isNotNull()).select("address", "label", "last_seq")
    if batch_id:
        lines = batch.sparkSession.read.schema(new.schema).parquet(f"{base}/lines/batch={batch_id - 1}")
    else:
        lines = new.limit(0)
    (lines.unionByName(new).groupBy("address").agg(F.max_by("label", "last_seq").alias("label"), F.max("last_seq").alias("last_seq"))
     .write.mode("overwrite").parquet(f"{base}/lines/batch={batch_id}"))
    known = registry.join(lines, "address", "left").select(
        "address", F.coalesce("label", "production_line").alias("production_line"))
    return ingest_messages(batch, known)


def _ingest_batch(batch: DataFrame, batch_id: int, registry: DataFrame, base: str) -> None:
    """Write one micro-batch's points and rejects."""
    batch = batch.persist()
    tagged = _tagged_batch(batch, batch_id, registry, base).persist()
    write_points(tagged.where(F.col("reason").isNull()).select("arrival_seq", *POINT_COLUMNS),
                 f"{base}/points/batch={batch_id}", "overwrite")
    (tagged.where(F.col("reason").isNotNull()).select("arrival_seq", "topic", "payload", "reason")
     .write.mode("overwrite").parquet(f"{base}/quarantine/batch={batch_id}"))
    tagged.unpersist()
    batch.unpersist()


def start_message_ingest(messages: DataFrame, registry: DataFrame, base: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write tagged motion points to ``points``, rejects to ``quarantine`` and device lines to ``lines`` under ``base``.

    Needs a source that delivers each device's messages in arrival order
    across micro-batches; inside one, any order will do.
    """
    return _writer(messages, checkpoint, trigger).foreachBatch(
        lambda batch, number: _ingest_batch(batch, number, registry, base)).start()


# ---- alerts on hard hits ------------------------------------------------------

def _first_delivery(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest delivery of a message, unless an earlier micro-batch had it."""
    first = None
    for rows in batches:
        earliest = rows.nsmallest(1, "arrival_seq")
        if first is None or earliest["arrival_seq"].iloc[0] < first["arrival_seq"].iloc[0]:
            first = earliest
    if first is not None and not state.exists:
        state.update((int(first["arrival_seq"].iloc[0]),))
        yield first[["arrival_seq", "topic", "payload"]]


def first_hits(messages: DataFrame, limit_g: float = HARD_HIT_G) -> DataFrame:
    """A stream's hard hits, each message once however often and late it is delivered again.

    The state holds a digest and a number for each hard hit, and nothing of other messages.
    """
    motion = D.with_motion_decode(D.motion_messages(messages)).where(F.col("reason").isNull())
    message = F.sha2(F.concat("topic", F.lit("\n"), "payload"), 256)
    hits = hard_hits(motion, limit_g).select("arrival_seq", "topic", "payload", message.alias("message"))
    return hits.groupBy("message").applyInPandasWithState(
        _first_delivery, SENSOR_MESSAGES, "first_seq long", "append", GroupStateTimeout.NoTimeout)


def _alert_batch(batch: DataFrame, batch_id: int, registry: DataFrame, curve_points: DataFrame, base: str,
                 curve_id: str, limit_g: float) -> None:
    batch = batch.persist()
    alerts = impact_alerts(_tagged_batch(batch, batch_id, registry, base), curve_points, curve_id, limit_g)
    alerts.write.mode("overwrite").parquet(f"{base}/alerts/batch={batch_id}")
    batch.unpersist()


def start_impact_alerts(messages: DataFrame, registry: DataFrame, curve_points: DataFrame, base: str, checkpoint: str,
                        interval: str = "10 seconds", trigger: dict | None = None, curve_id: str = DEFAULT_CURVE,
                        limit_g: float = HARD_HIT_G) -> StreamingQuery:
    """Write an alert for each hit above ``limit_g`` to the table ``alerts`` under ``base``, as messages land.

    Runs until it is stopped and looks for messages every ``interval``; with another
    ``trigger``, as that says. A message delivered again raises no second alert,
    in any later micro-batch and after any restart. An alert has the line in force when its
    message first arrived. Needs a source that delivers messages in arrival order across
    micro-batches. ``curve_points`` are a few densified curves.
    """
    assignments = messages.where(F.col("topic").contains(LINE_KIND)).select("arrival_seq", "topic", "payload")
    relevant = first_hits(messages, limit_g).unionByName(assignments)
    curve_points = curve_points.checkpoint()
    return _writer(relevant, checkpoint, trigger or {"processingTime": interval}).foreachBatch(
        lambda batch, number: _alert_batch(batch, number, registry, curve_points, base, curve_id, limit_g)).start()


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(f"{base}/alerts").select(*ALERT_COLUMNS)


# ---- fan-out to several sinks ------------------------------------------------

def _fan_out_batch(batch: DataFrame, batch_id: int, base: str, prefix: str) -> None:
    batch = batch.persist()
    (batch.select("address", *RECORDING_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS)
     .partitionBy("address").csv(f"{base}/csv/batch={batch_id}"))
    points = batch.select(F.lit(MEASUREMENT).alias("measurement"), "address", "production_line", "_time",
                          "packet_id", *[F.col(c).alias(s) for s, c in zip(POINT_FIELDS, CHANNELS)])
    write_points(points, f"{base}/points/batch={batch_id}", "overwrite")
    raw = points.select("address", F.col("_time").alias("received_at"), "packet_id", *POINT_FIELDS)
    D.encode_messages(raw, prefix).write.mode("overwrite").parquet(f"{base}/messages/batch={batch_id}")
    batch.unpersist()


def start_fan_out(readings: DataFrame, base: str, checkpoint: str, prefix: str = MEASUREMENT,
                  trigger: dict | None = None) -> StreamingQuery:
    """Send every reading to the recording CSVs, the point store and outbound messages."""
    return _writer(readings, checkpoint, trigger).foreachBatch(
        lambda batch, number: _fan_out_batch(batch, number, base, prefix)).start()
