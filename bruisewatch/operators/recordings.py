"""Per-reading transforms of recordings: units, clock, spacing and playback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bruisewatch.functions.motion import ACCEL_LSB, GYRO_LSB
from bruisewatch.functions.timecols import bucket_index, epoch_micros, seconds_between
from bruisewatch.operators.grid import STEP_US
from bruisewatch.operators.ordered import running_sums, with_neighbour
from bruisewatch.operators.recording_order import CHUNK_US, RECORDING_ORDER, add_time_chunk
from bruisewatch.schemas import ACCEL, CHANNELS, GYRO


def calibrate(df: DataFrame, accel_lsb: float = ACCEL_LSB, gyro_lsb: float = GYRO_LSB) -> DataFrame:
    """Raw counts to g and degrees per second; quaternions are left as they are."""
    return df.withColumns({**{c: F.col(c) / F.lit(gyro_lsb) for c in GYRO},
                           **{c: F.col(c) / F.lit(accel_lsb) for c in ACCEL}})


def remove_gravity(df: DataFrame, gravity: Sequence[float] = (0.0, 0.0, 4096.0),
                   cols: Sequence[str] = tuple(ACCEL)) -> DataFrame:
    """Subtract a constant gravity vector (same units as ``cols``) per axis."""
    return df.withColumns({c: F.col(c) - F.lit(float(g)) for c, g in zip(cols, gravity)})


def shift_clock(df: DataFrame, hours: int = 1, col: str = "_time") -> DataFrame:
    """Add a fixed offset to the clock, with no zone or daylight-saving rules."""
    return df.withColumn(col, F.timestamp_add("HOUR", F.lit(hours), F.col(col)))


def select_channels(df: DataFrame, keys: Sequence[str] = ("recording_id",)) -> DataFrame:
    """Keys, time and the six motion channels; drops quaternions and helpers."""
    return df.select(*keys, "_time", *GYRO, *ACCEL)


def with_time_diff(df: DataFrame, keys: Sequence[str] = ("recording_id",),
                   first: float | None = 0.0, chunk_us: int = CHUNK_US) -> DataFrame:
    """Seconds since the previous row of the series, ``first`` on its first row."""
    chunked = add_time_chunk(df, chunk_us=chunk_us)
    out = with_neighbour(chunked, list(keys), RECORDING_ORDER, "_chunk", [], "previous", "_prev")
    diff = seconds_between(F.col("_prev")["_time"], F.col("_time"))
    if first is not None:
        diff = F.coalesce(diff, F.lit(float(first)))
    return out.withColumn("time_diff", diff).drop("_prev", "_chunk")


def prepare_recordings(raw: DataFrame, keys: Sequence[str] = ("recording_id",),
                       shift_hours: int = 1) -> DataFrame:
    """Processed recordings: physical units, shifted clock and ``time_diff``."""
    cols = [c for c in raw.columns if c != "action"]
    out = with_time_diff(calibrate(raw.select(*cols)), keys)
    return shift_clock(out, shift_hours).select(*keys, "_time", "packet_id", *CHANNELS, "time_diff")


def replay_timeline(processed: DataFrame, keys: Sequence[str] = ("recording_id",),
                    fallback: float = 0.01, chunk_us: int = CHUNK_US) -> DataFrame:
    """Playback schedule: per-row delay, running offset and percent progress.

    The delay is the row's ``time_diff`` (or ``fallback`` when it is missing or
    0). Offsets are summed as decimals of microseconds, so they are exact.
    """
    keys = list(keys)
    delay = F.when(F.col("time_diff").isNull() | (F.col("time_diff") == 0), F.lit(fallback)) \
        .otherwise(F.col("time_diff"))
    rows = add_time_chunk(processed.withColumn("delay_s", delay), chunk_us=chunk_us)
    # Of repeated rows the first has the time since the row before them, the others have none.
    rows = rows.withColumn("_since", -F.coalesce("time_diff", F.lit(0.0)))
    rows = running_sums(rows, keys, [*RECORDING_ORDER, "_since"], "_chunk",
                        {"_rows": F.lit(1), "_off": F.col("delay_s").cast("decimal(38,6)")})
    counts = processed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.join(counts, keys)
    a = F.lit(100) * F.col("_rows")
    progress = F.floor((F.lit(2) * a + F.col("_n")) / (F.lit(2) * F.col("_n")))
    return rows.select(*keys, (F.col("_rows") - 1).cast("int").alias("pos"), "_time", "delay_s",
                       F.col("_off").cast("double").alias("offset_s"),
                       progress.cast("int").alias("progress"))


def recording_gaps(df: DataFrame, keys: Sequence[str] = ("recording_id",),
                   max_gap_s: float = 1.0, chunk_us: int = CHUNK_US) -> DataFrame:
    """Consecutive distinct reading times further apart than ``max_gap_s``."""
    keys = list(keys)
    times = add_time_chunk(df.select(*keys, "_time").distinct(), chunk_us=chunk_us)
    times = with_neighbour(times, keys, ["_time"], "_chunk", [], "previous", "_prev")
    gaps = times.select(*keys, F.col("_prev")["_time"].alias("gap_start"),
                        F.col("_time").alias("gap_end"))
    gaps = gaps.withColumn("seconds", seconds_between("gap_start", "gap_end"))
    return gaps.where(F.col("seconds") > F.lit(max_gap_s))


def recording_quality(df: DataFrame, keys: Sequence[str] = ("recording_id",), max_gap_s: float = 1.0,
                      step_us: int = STEP_US, chunk_us: int = CHUNK_US) -> DataFrame:
    """Whether a series is fit for analysis: repeats, missing values, restarts, lost packets, dropouts, measured share.

    A packet is a distinct time and counter. Steps from one packet to the next give everything
    but the first three counts, the measured share of the grid too: a bucket is
    occupied for each step into another bucket, and none is built. Exact repeats change only
    ``readings`` and ``repeats``.
    """
    keys = list(keys)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    null = F.greatest(*[F.col(c).isNull() for c in CHANNELS])
    counts = rows.groupBy(*keys).agg(F.sum("_n").alias("readings"), F.sum(F.col("_n") - 1).alias("repeats"),
                                     F.count_if(null).alias("incomplete"))
    packets = add_time_chunk(df.select(*keys, "_time", "packet_id").distinct(), chunk_us=chunk_us)
    packets = with_neighbour(packets, keys, ["_time", "packet_id"], "_chunk", [], "previous", "_prev")
    step, gap_us = F.col("packet_id") - F.col("_prev.packet_id"), epoch_micros("_time") - epoch_micros(F.col("_prev._time"))
    bucket, before = bucket_index("_time", step_us), bucket_index(F.col("_prev._time"), step_us)
    steps = packets.groupBy(*keys).agg(
        F.count_if(step <= 0).alias("restarts"), F.coalesce(F.sum(F.when(step > 0, step - 1)), F.lit(0)).alias("missing_packets"),
        (F.coalesce(F.sum(F.when(gap_us > F.lit(max_gap_s * 1e6), gap_us)), F.lit(0)) / F.lit(1e6)).alias("dropout_s"),
        ((1 + F.count_if(bucket != before)) / (F.max(bucket) - F.min(bucket) + 1)).alias("measured_share"))
    return counts.join(steps, keys)
