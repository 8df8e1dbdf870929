"""Device registry joins, line tagging in arrival order and link audits.

The registry grows with the fleet, so its joins are left to adaptive
execution, which broadcasts it only when its measured size is small. Line
tagging and session audits order each device's messages; a device may send a
large share of all traffic, so they use the chunked helpers in
:mod:`bruisewatch.operators.ordered` instead of one window per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bruisewatch.functions.text import LINE_KIND, line_label, topic_address
from bruisewatch.functions.timecols import time_chunk
from bruisewatch.operators.ordered import running_sums, with_last_valid, with_neighbour

# Default production line of a device before any assignment, when no registry is used.
DEFAULT_LINE = "test"
# Chunk of a device's packet stream: one hour of its clock.
PACKET_CHUNK_US = 3_600_000_000
# Messages in one chunk of a message stream, on average.
SEQ_CHUNK = 50_000


def known_devices(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Every row with ``registered``: whether its address is in the registry (exact match)."""
    reg = registry.select("address").distinct().withColumn("registered", F.lit(True))
    out = df.join(reg, "address", "left")
    return out.withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))


def attach_line(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows of registered devices with the registry's production line."""
    return df.join(registry.select("address", "production_line"), "address", "inner")


def device_names(registry: DataFrame, prefix: str = "Tag-") -> DataFrame:
    """Advertised radio name: prefix plus the last four hex digits of the address."""
    digits = F.replace(F.upper(F.col("address")), F.lit(":"), F.lit(""))
    return registry.select("address", F.concat(F.lit(prefix), F.right(digits, F.lit(4))).alias("name"))


def arrival_width(messages: DataFrame) -> int:
    """How many arrival numbers a chunk of messages spans; they may be times or have gaps. Reads one column."""
    low, high, count = messages.agg(F.min("arrival_seq"), F.max("arrival_seq"), F.count("arrival_seq")).first()
    return max(1, (high - low) * SEQ_CHUNK // count) if count else 1


def line_as_of(messages: DataFrame, initial: Column | None = None, keep_all: bool = False,
               width: int | None = None) -> DataFrame:
    """Tag each motion message with the line last assigned to its device before it.

    Assignments are 'prod_line' messages; the label is the payload before its
    first comma. ``initial`` gives the line before any assignment (default
    'test'). Returns the non-assignment messages with ``address`` and ``line``
    (all messages with ``keep_all``). ``width`` is the chunks' :func:`arrival_width`.
    """
    width = width or arrival_width(messages)
    m = messages.withColumns({"address": topic_address(F.col("topic")),
                              "_label": F.when(F.col("topic").contains(LINE_KIND),
                                               line_label(F.col("payload")))})
    m = m.withColumn("_chunk", F.floor(F.col("arrival_seq") / width))
    m = with_last_valid(m, ["address"], ["arrival_seq"], "_chunk", ["_label"], "forward", "_lv")
    # The carried value at an assignment is the assignment itself; readings
    # only ever follow, so "at or before" equals "strictly before" for them.
    line = F.coalesce(F.col("_lv_label")["v"], initial if initial is not None else F.lit(DEFAULT_LINE))
    out = m.withColumn("line", line)
    if not keep_all:
        out = out.where(~F.col("topic").contains(LINE_KIND))
    return out.drop("_label", "_lv_label", "_chunk")


def latest_assignments(messages: DataFrame) -> DataFrame:
    """Each device's last assigned ``label`` with its ``last_seq``, and how many ``assignments`` it got."""
    a = messages.where(F.col("topic").contains(LINE_KIND)).select(
        topic_address(F.col("topic")).alias("address"), "arrival_seq",
        line_label(F.col("payload")).alias("label"))
    return a.groupBy("address").agg(F.max_by("label", "arrival_seq").alias("label"),
                                    F.count(F.lit(1)).alias("assignments"),
                                    F.max("arrival_seq").alias("last_seq"))


def current_device_lines(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry, all its columns kept, with each device's latest line, ``assignments`` and ``last_seq``."""
    out = registry.join(latest_assignments(messages), "address", "left")
    return out.withColumns({"production_line": F.coalesce("label", "production_line"),
                            "assignments": F.coalesce("assignments", F.lit(0)).cast("long")}).drop("label")


def unregistered_devices(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Addresses in message topics that are not registered, with message counts."""
    m = messages.select(topic_address(F.col("topic")).alias("address"), "arrival_seq") \
        .where(F.col("address").isNotNull())
    m = m.join(registry.select("address"), "address", "left_anti")
    return m.groupBy("address").agg(F.count(F.lit(1)).alias("messages"),
                                    F.min("arrival_seq").alias("first_seq"),
                                    F.max("arrival_seq").alias("last_seq"))


def with_sessions(rows: DataFrame, key: str = "address", time_col: str = "received_at",
                  chunk_us: int = PACKET_CHUNK_US) -> DataFrame:
    """Add ``session``: a device's rows numbered into sessions from 0.

    Rows are ordered by time, then counter; a session starts at the first row
    and wherever the counter does not increase (a restart after reconnecting).
    """
    order = [time_col, "packet_id"]
    d = rows.withColumn("_chunk", time_chunk(time_col, chunk_us))
    d = with_neighbour(d, [key], order, "_chunk", [], "previous", "_prev")
    start = (F.col("_prev").isNull() | (F.col("packet_id") <= F.col("_prev")["packet_id"])).cast("long")
    d = running_sums(d.withColumn("_start", start), [key], [*order, "_start"], "_chunk", {"_session": F.col("_start")})
    return d.withColumn("session", (F.col("_session") - 1).cast("int")).drop("_prev", "_start", "_session",
                                                                            "_chunk")


def packet_sessions(decoded: DataFrame, chunk_us: int = PACKET_CHUNK_US) -> DataFrame:
    """Split each device's packets into sessions at counter restarts.

    Returns one row per address and session with its time span, packets
    received and packets missing from the counter's gaps (within a session
    the counter only increases, so its range gives the packets sent).
    """
    d = with_sessions(decoded.select("address", "received_at", "packet_id"), chunk_us=chunk_us)
    return d.groupBy("address", "session").agg(
        F.min("received_at").alias("first_time"), F.max("received_at").alias("last_time"),
        F.count(F.lit(1)).alias("received"),
        (F.max("packet_id") - F.min("packet_id") + 1 - F.count(F.lit(1))).alias("missing"))
