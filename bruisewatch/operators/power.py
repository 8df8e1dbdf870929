"""Power study: steady current draw and battery life per sensor configuration.

A power meter samples current and voltage about 291 times per second. Each
run is one configuration (battery level, sampling frequency). The trailing
means over thousands of samples use decimal prefix sums joined at a fixed
offset instead of wide window frames, which would cost rows x width and put
a whole run in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bruisewatch.functions.timecols import seconds_between, time_chunk
from bruisewatch.operators.ordered import running_sums, with_positions

# Meter rate (samples per second) and the steady-state tail in seconds.
METER_RATE = 291
TAIL_SECONDS = 10
ROLLING_SIZE = 2000
CAPACITY_MAH = 100.0
RUN_ORDER = ["_time", "current_ma", "voltage"]
RUN_CHUNK_US = 60_000_000
_DEC = "decimal(38,12)"


def compose_time(log: DataFrame) -> DataFrame:
    """One timestamp from the meter's date, time and fraction columns; current in mA."""
    base = F.try_to_timestamp(F.concat_ws(" ", "date", "time"), F.lit("MM/dd/yyyy HH:mm:ss"))
    frac = F.round(F.col("fractional_seconds") * F.lit(1_000_000.0)).cast("long")
    t = F.timestamp_add("MICROSECOND", frac, base.cast("timestamp_ntz"))
    return log.select("run_id", t.alias("_time"), (F.col("reading") * F.lit(1000.0)).alias("current_ma"),
                      F.col("value").alias("voltage"))


def trailing_means(rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
                   cols: dict[str, str], size: int, complete: bool = True,
                   pos: str = "pos") -> DataFrame:
    """Trailing mean over the row and the ``size - 1`` rows before it.

    ``cols`` maps output names to input columns. With ``complete`` the mean
    is null unless all ``size`` rows exist and are non-null; otherwise it is
    the mean of the non-null values in the frame (null if none). Adds
    ``pos``, the 0-based row number in the series.
    """
    keys = list(keys)
    sums: dict[str, Column] = {"_rows": F.lit(1)}
    for out, c in cols.items():
        sums[f"_s_{out}"] = F.col(c).cast(_DEC)
        sums[f"_n_{out}"] = F.col(c).isNotNull().cast("long")
    # The running sums are read twice (each row and its earlier row), so they
    # are checkpointed to the shared checkpoint folder once.
    r = running_sums(rows, keys, order, chunk, sums).withColumn(pos, F.col("_rows") - 1).checkpoint()
    # The prefix sums ``size`` rows back, keyed by the position they serve.
    earlier = r.select(*[F.col(k).alias(f"_e_{k}") for k in keys], (F.col(pos) + size).alias("_at"),
                       *[F.col(f"_s_{o}").alias(f"_ps_{o}") for o in cols],
                       *[F.col(f"_n_{o}").alias(f"_pn_{o}") for o in cols])
    cond = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in keys] + [F.col(pos) == F.col("_at")]
    joined = r.join(earlier, cond, "left").drop(*[f"_e_{k}" for k in keys], "_at")
    means = {}
    for o in cols:
        s = F.col(f"_s_{o}") - F.coalesce(F.col(f"_ps_{o}"), F.lit(0))
        n = F.col(f"_n_{o}") - F.coalesce(F.col(f"_pn_{o}"), F.lit(0))
        if complete:
            means[o] = F.when((F.col(pos) >= size - 1) & (n == size), (s / F.lit(size)).cast("double"))
        else:
            means[o] = F.when(n > 0, (s / n).cast("double"))
    drop = ["_rows", *[f"_{p}_{o}" for o in cols for p in ("s", "n", "ps", "pn")]]
    return joined.withColumns(means).drop(*drop)


def rolling_power(readings: DataFrame, size: int = ROLLING_SIZE) -> DataFrame:
    """Rows of each run with ``pos`` and 2,000-row trailing current and voltage."""
    rows = readings.withColumn("_chunk", time_chunk("_time", RUN_CHUNK_US))
    out = trailing_means(rows, ["run_id"], RUN_ORDER, "_chunk",
                         {"rolling_current": "current_ma", "rolling_voltage": "voltage"}, size)
    return out.drop("_chunk")


def numbered_readings(readings: DataFrame) -> DataFrame:
    """Rows of each run with ``pos``, their number from 0 in time order."""
    rows = readings.withColumn("_chunk", time_chunk("_time", RUN_CHUNK_US))
    return with_positions(rows, ["run_id"], RUN_ORDER, "_chunk").drop("_chunk")


def tail_rows(rows: DataFrame, n: int = METER_RATE * TAIL_SECONDS) -> DataFrame:
    """The last ``n`` rows of each run by ``pos``: adds ``rank`` (1 = last) and ``kept_pos``."""
    counts = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    r = rows.join(counts, "run_id").withColumn("rank", F.col("_n") - F.col("pos"))
    r = r.where(F.col("rank") <= n)
    return r.withColumn("kept_pos", F.least(F.col("_n"), F.lit(n)) - F.col("rank")).drop("_n")


def summary(tail: DataFrame, runs: DataFrame) -> DataFrame:
    """The saved summary: kept rows with elapsed seconds and the run's configuration."""
    first = tail.groupBy("run_id").agg(F.min("_time").alias("_t0"))
    s = tail.join(first, "run_id").join(runs.select("run_id", "battery_level", "frequency"), "run_id")
    return s.select("run_id", F.col("kept_pos").cast("int").alias("pos"),
                    seconds_between("_t0", "_time").alias("elapsed_s"), "rolling_current", "rolling_voltage",
                    "battery_level", "frequency")


def steady_current(tail: DataFrame) -> DataFrame:
    """Mean of the non-null rolling current over each run's tail."""
    return tail.groupBy("run_id").agg(F.avg("rolling_current").alias("steady_current_ma"))


def battery_life(current_ma: Column, capacity_mah: float = CAPACITY_MAH) -> Column:
    """Hours of battery life; null when the current is missing or 0."""
    return F.when(current_ma.isNotNull() & (current_ma != 0), F.lit(capacity_mah) / current_ma)


def configuration_label(volts: Column, hertz: Column) -> Column:
    """Label such as ``3.7V - 20Hz``."""
    return F.concat(F.format_number(volts, 1), F.lit("V - "), hertz.cast("string"), F.lit("Hz"))


def smooth_by_group(summary_rows: DataFrame, runs: DataFrame, keys: Sequence[str] = ("battery_level", "frequency"),
                    size: int = 200) -> DataFrame:
    """Trailing mean of the non-null rolling current over ``size`` rows of a configuration.

    Rows of a configuration follow run start time, run id and position.
    """
    keys = list(keys)
    rows = summary_rows.join(runs.select("run_id", "started_at"), "run_id")
    rows = rows.withColumn("_chunk", F.struct("started_at", "run_id"))
    out = trailing_means(rows, keys, ["started_at", "run_id", "pos"], "_chunk",
                         {"smoothed": "rolling_current"}, size, complete=False, pos="_gpos")
    return out.drop("_chunk", "_gpos", "started_at")
