"""Regular 10 ms grids: bucket means, empty buckets and linear filling.

Recordings arrive irregularly (about 30 rows per second, with dropouts of
seconds to minutes). Analysis runs on a regular grid of clock-aligned,
left-closed buckets labelled by their start. Empty buckets between a series'
first and last reading are generated from the gap before the next occupied
bucket, in blocks, so no single array or task holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bruisewatch.functions.timecols import bucket_index, from_micros, seconds_between
from bruisewatch.operators.ordered import running_sums, with_neighbour, with_surroundings
from bruisewatch.operators.recording_order import CHUNK_US

STEP_US = 10_000
# Buckets per chunk when splitting a long grid across tasks (ten minutes at 10 ms).
GRID_CHUNK_BUCKETS = 60_000
# Largest run of empty buckets generated from one array.
GAP_BLOCK = 4096


def add_bucket(df: DataFrame, step_us: int = STEP_US, time_col: str = "_time",
               name: str = "b") -> DataFrame:
    """Add the index of the clock-aligned bucket of each row."""
    return df.withColumn(name, bucket_index(time_col, step_us))


def bucket_start(bucket: str | Column = "b", step_us: int = STEP_US) -> Column:
    """Start time of a bucket index."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    return from_micros(b * F.lit(step_us))


def explode_range(df: DataFrame, lo: str, hi: str, name: str, block: int = GAP_BLOCK) -> DataFrame:
    """One row per integer in [lo, hi] for each input row; none when lo > hi.

    Ranges are cut into blocks first, which are dealt out to all tasks: a long gap
    never becomes one array or one task's work.
    """
    span = F.col(hi) - F.col(lo)
    blocks = df.where(span >= 0).withColumn(
        "_blk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(span / block).cast("long"))))
    # A fixed number of tasks, since adaptive execution would join blocks that are small only until they are expanded.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(tasks, lo, "_blk")
    start = F.col(lo) + F.col("_blk") * F.lit(block)
    stop = F.least(F.col(hi), start + F.lit(block - 1))
    return blocks.withColumn(name, F.explode(F.sequence(start, stop))).drop("_blk")


def _interpolate(prev: Column, nxt: Column, i: Column) -> Column:
    slope = (nxt["v"] - prev["v"]) / (nxt["b"] - prev["b"]).cast("double")
    return (F.when(prev.isNull(), nxt["v"])
            .when(nxt.isNull(), prev["v"])
            .when(nxt["b"] == prev["b"], prev["v"])
            .otherwise(prev["v"] + slope * (i - prev["b"]).cast("double")))


def fill_grid(occupied: DataFrame, keys: Sequence[str], cols: Sequence[str],
              passthrough: dict[str, Column] | None = None,
              chunk_buckets: int = GRID_CHUNK_BUCKETS, cut_lineage: bool = True) -> DataFrame:
    """Complete a table of occupied buckets into a regular, linearly filled grid.

    ``occupied`` has the series keys, bucket index ``b`` and the ``cols`` to
    fill (each may be null in an occupied bucket). The result has one row per
    bucket from each series' first to last occupied bucket. A missing value
    is interpolated by bucket index between the nearest buckets with a value,
    and takes the nearest value before the first or after the last. Each
    ``passthrough`` column keeps its value on occupied buckets and takes the
    given default on generated ones. Adds ``occupied`` (boolean). With
    ``cut_lineage`` the bucket table is checkpointed to the shared checkpoint
    folder first, since the filling reads it several times.
    """
    keys = list(keys)
    passthrough = passthrough or {}
    occ = occupied.withColumn("_gchunk", F.floor(F.col("b") / chunk_buckets).cast("long"))
    if cut_lineage:
        occ = occ.checkpoint()
    occ = with_surroundings(occ, keys, "b", "_gchunk", cols, "_nb")

    own = occ.select(
        *keys, "b", F.lit(True).alias("occupied"),
        *[F.when(F.col(c).isNotNull(), F.col(c))
          .otherwise(_interpolate(F.col(f"_before_{c}"), F.col(f"_after_{c}"), F.col("b"))).alias(c)
          for c in cols],
        *[F.col(p) for p in passthrough])

    # Buckets after an occupied one: the value before them is this bucket's own
    # value when present; the value after them is the next one at or after the
    # next occupied bucket, which is the nearest strictly after this bucket.
    gaps = occ.where(F.col("_nb").isNotNull() & (F.col("_nb") - F.col("b") > 1))
    gaps = gaps.select(
        *keys, (F.col("b") + 1).alias("_lo"), (F.col("_nb") - 1).alias("_hi"),
        *[F.when(F.col(c).isNotNull(), F.struct(F.col("b").alias("b"), F.col(c).alias("v")))
          .otherwise(F.col(f"_before_{c}")).alias(f"_p_{c}") for c in cols],
        *[F.col(f"_after_{c}").alias(f"_n_{c}") for c in cols])
    gaps = explode_range(gaps, "_lo", "_hi", "b")
    filled = gaps.select(
        *keys, "b", F.lit(False).alias("occupied"),
        *[_interpolate(F.col(f"_p_{c}"), F.col(f"_n_{c}"), F.col("b")).alias(c) for c in cols],
        *[default.alias(p) for p, default in passthrough.items()])
    return own.unionByName(filled)


def resample_mean(df: DataFrame, keys: Sequence[str], cols: dict[str, Column],
                  step_us: int = STEP_US) -> DataFrame:
    """Mean of each expression per series and occupied bucket, with a row count.

    ``cols`` maps output names to per-row expressions (for example a channel
    converted to physical units). Averages skip nulls, so a bucket whose rows
    all lack a value gets null.
    """
    keys = list(keys)
    bucketed = add_bucket(df, step_us)
    return bucketed.groupBy(*keys, "b").agg(F.count(F.lit(1)).alias("rows"),
                                            *[F.avg(e).alias(n) for n, e in cols.items()])


def cut_at_gaps(df: DataFrame, keys: Sequence[str], max_gap_s: float, time_col: str = "_time",
                chunk_us: int = CHUNK_US) -> DataFrame:
    """Number the ``stretch`` of each row: longest runs of a series with no gap above ``max_gap_s``, from 0.

    With the stretch among its keys a grid is built and filled for each stretch apart, so a gap of
    days adds no buckets.
    """
    rows = with_neighbour(df.withColumn("_chunk", bucket_index(time_col, chunk_us)), keys, [time_col], "_chunk", [], "previous", "_prev")
    goes_on = F.coalesce(seconds_between(F.col("_prev")[time_col], F.col(time_col)) <= F.lit(max_gap_s), F.lit(False))
    # Of rows at one time the one that begins a stretch comes first, so all of them belong to it.
    rows = rows.withColumn("_goes_on", goes_on.cast("int")).drop("_prev")
    rows = running_sums(rows, keys, [time_col, "_goes_on"], "_chunk", {"_stretch": 1 - F.col("_goes_on")})
    return rows.withColumn("stretch", F.col("_stretch") - 1).drop("_stretch", "_goes_on", "_chunk")


def time_grid(df: DataFrame, keys: Sequence[str], step_us: int = STEP_US,
              chunk_buckets: int = GRID_CHUNK_BUCKETS, cut_lineage: bool = True, max_gap_s: float | None = None) -> DataFrame:
    """Every bucket from each series' first to last reading, with its row count.

    With ``max_gap_s`` longer gaps get no buckets, and the ``stretch`` of each bucket is added.
    """
    keys = list(keys)
    if max_gap_s is not None:
        df, keys = cut_at_gaps(df, keys, max_gap_s), [*keys, "stretch"]
    occ = resample_mean(df, keys, {}, step_us)
    occ = occ.withColumn("_gchunk", F.floor(F.col("b") / chunk_buckets).cast("long"))
    if cut_lineage:
        occ = occ.checkpoint()
    occ = with_surroundings(occ, keys, "b", "_gchunk", [], "_nb")
    own = occ.select(*keys, "b", "rows")
    gaps = occ.where(F.col("_nb").isNotNull() & (F.col("_nb") - F.col("b") > 1))
    gaps = gaps.select(*keys, (F.col("b") + 1).alias("_lo"), (F.col("_nb") - 1).alias("_hi"))
    empty = explode_range(gaps, "_lo", "_hi", "b").select(*keys, "b", F.lit(0).cast("long").alias("rows"))
    return own.unionByName(empty)
