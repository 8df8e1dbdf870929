"""Impact analysis of recordings: zones, the 10 ms grid and its histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bruisewatch.functions.motion import ACCEL_LSB, IMPACT_THRESHOLDS, impact_class, impact_force, norm3, unit_direction
from bruisewatch.functions.timecols import seconds_between
from bruisewatch.operators.grid import STEP_US, add_bucket, bucket_start, fill_grid
from bruisewatch.operators.ordered import running_sums, with_neighbour
from bruisewatch.operators.recording_order import CHUNK_US
from bruisewatch.operators.zones import (
    assign_zones, change_points, change_scores, positioned_magnitudes,
)
from bruisewatch.schemas import ACCEL

# Readings above this magnitude (g) belong to a collision, the limit of the second impact class.
COLLISION_G = IMPACT_THRESHOLDS[1]
# Two readings further apart than this (seconds) belong to different collisions.
COLLISION_GAP_S = 1.0
# Readings in one chunk of a recording when its collisions are put together.
EVENT_CHUNK = 20_000


def zoned_rows(recordings: DataFrame, keys: Sequence[str] = ("recording_id",),
               n_breaks: int = 5, width: int = 100, jump: int = 5,
               chunk_us: int = CHUNK_US, cut_lineage: bool = True) -> DataFrame:
    """Rows with complete acceleration, their position and line zone.

    With ``cut_lineage`` the numbered rows are checkpointed to the shared
    checkpoint folder once, because the scores, the peaks and the zone labels
    all read them.
    """
    keys = list(keys)
    positioned = positioned_magnitudes(recordings, keys, chunk_us)
    if cut_lineage:
        positioned = positioned.checkpoint()
    breaks = change_points(change_scores(positioned, keys, width, jump), keys, n_breaks, width, jump)
    return assign_zones(positioned, breaks, keys)


def zone_grid(zoned: DataFrame, keys: Sequence[str] = ("recording_id",),
              step_us: int = STEP_US, lsb: float = ACCEL_LSB, cut_lineage: bool = True) -> DataFrame:
    """The regular grid of a zoned recording.

    Per occupied bucket the axes (in g) and the zone label are averaged; empty
    buckets are filled linearly by bucket index. Magnitude is recomputed from
    the filled axes, and the filled zone is truncated to an integer, so a gap
    between two zones goes to the earlier one.
    """
    keys = list(keys)
    bucketed = add_bucket(zoned, step_us)
    occupied = bucketed.groupBy(*keys, "b").agg(
        *[F.avg(F.col(a) / F.lit(lsb)).alias(a) for a in ACCEL],
        F.avg(F.col("zone").cast("double")).alias("zone_f"))
    grid = fill_grid(occupied, keys, [*ACCEL, "zone_f"], cut_lineage=cut_lineage)
    return grid.select(*keys, "b", bucket_start("b", step_us).alias("_time"), "occupied",
                       *ACCEL, F.floor("zone_f").cast("int").alias("zone"),
                       norm3(*ACCEL).alias("magnitude"))


def zone_impact_counts(grid: DataFrame, keys: Sequence[str] = ("recording_id",)) -> DataFrame:
    """Grid buckets per series, zone and impact class (10 ms of exposure each)."""
    keys = list(keys)
    return (grid.withColumn("impact", impact_class("magnitude"))
            .groupBy(*keys, "zone", "impact").agg(F.count(F.lit(1)).alias("buckets")))


def collisions(zoned: DataFrame, keys: Sequence[str] = ("recording_id",), limit_g: float = COLLISION_G,
               max_gap_s: float = COLLISION_GAP_S, chunk: int = EVENT_CHUNK) -> DataFrame:
    """The separate hits in each series: runs of consecutive readings above ``limit_g``.

    ``zoned`` comes from :func:`zoned_rows`. Only readings above the limit are moved; two follow
    one another if their positions do, also across chunks. Returns one row per run with its
    number ``event`` from 0, its span, and of its strongest reading (the first of equal ones) the zone,
    magnitude, direction and force.
    """
    keys = list(keys)
    hits = zoned.where(F.col("m") > F.lit(limit_g)).select(
        *keys, "pos", "_time", "zone", "m", *ACCEL, F.floor(F.col("pos") / chunk).alias("_chunk"))
    hits = with_neighbour(hits, keys, ["pos"], "_chunk", ["_time"], "previous", "_prev")
    goes_on = (F.col("_prev.pos") == F.col("pos") - 1) & (seconds_between(F.col("_prev._time"), F.col("_time")) <= F.lit(max_gap_s))
    hits = hits.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).drop("_prev")
    hits = running_sums(hits, keys, ["pos"], "_chunk", {"_event": F.col("_starts")})
    peak = F.max_by(F.struct("zone", "m", *ACCEL), F.struct("m", -F.col("pos")))
    runs = hits.groupBy(*keys, "_event").agg(F.min("_time").alias("start_time"), F.max("_time").alias("end_time"), peak.alias("_peak"))
    direction = unit_direction(*[F.col(f"_peak.{a}") for a in ACCEL])
    return runs.select(*keys, (F.col("_event") - 1).cast("int").alias("event"), "start_time", "end_time", F.col("_peak.zone").alias("zone"),
                       F.col("_peak.m").alias("peak_magnitude"), *[d.alias(f"dir_{a}") for a, d in zip("xyz", direction)],
                       impact_force("_peak.m").alias("force_n"))
