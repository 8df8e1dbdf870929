"""Radio survey: signal strength and reading spacing by distance and receiver.

A survey places the tag at even distances from each receiver and logs about
ten readings per pair. Groups are (survey, distance, receiver type); the
spacing of readings is computed with the chunked neighbour helper so a very
long capture never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bruisewatch.functions.timecols import seconds_between, time_chunk
from bruisewatch.operators.ordered import running_sums, with_neighbour

GROUP = ["survey_id", "distance", "type"]
# Chunk of a survey group's clock: one hour.
SURVEY_CHUNK_US = 3_600_000_000


def reading_intervals(survey: DataFrame) -> DataFrame:
    """Seconds since the previous reading of the same group; null on the first."""
    order = ["timestamp", "rssi"]
    s = survey.withColumn("_chunk", time_chunk("timestamp", SURVEY_CHUNK_US))
    s = with_neighbour(s, GROUP, order, "_chunk", [], "previous", "_prev")
    return s.withColumn("interval_s", seconds_between(F.col("_prev")["timestamp"], F.col("timestamp"))) \
        .drop("_prev", "_chunk")


def group_stats(survey: DataFrame) -> DataFrame:
    """Per present group: readings, mean RSSI (dBm) and mean interval (s)."""
    return reading_intervals(survey).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("rssi").alias("mean_rssi"),
        F.avg("interval_s").alias("mean_interval_s"))


def level_matrix(survey: DataFrame) -> DataFrame:
    """Every distance and receiver type pair of each survey (its own levels)."""
    distances = survey.select("survey_id", "distance").distinct()
    types = survey.select("survey_id", "type").distinct()
    return distances.join(types, "survey_id")


def complete_matrix(stats: DataFrame, levels: DataFrame, fill: float = 0.0) -> DataFrame:
    """Left join of group statistics onto every level pair, with a presence flag.

    Absent pairs get ``fill`` in every statistic; a present pair whose
    statistic is missing keeps the null.
    """
    marked = stats.withColumn("present", F.lit(True))
    out = levels.join(marked, GROUP, "left")
    present = F.coalesce(F.col("present"), F.lit(False))
    values = [c for c in stats.columns if c not in GROUP]
    return out.select(*GROUP, present.alias("present"),
                      *[F.when(present, F.col(c)).otherwise(F.lit(fill).cast(stats.schema[c].dataType))
                        .alias(c) for c in values])


def sorted_survey(survey: DataFrame) -> DataFrame:
    """Every reading with ``ord``, its 1-based position in report order.

    The order is type, distance, timestamp, survey and RSSI. Positions come
    from running counts per (type, distance, hour) chunk, so no single task
    sorts the whole table.
    """
    order = ["type", "distance", "timestamp", "survey_id", "rssi"]
    s = survey.withColumn("_chunk", F.struct("type", "distance",
                                             time_chunk("timestamp", SURVEY_CHUNK_US).alias("h")))
    s = running_sums(s, [], order, "_chunk", {"ord": F.lit(1)})
    return s.drop("_chunk")


def distinct_levels(survey: DataFrame) -> DataFrame:
    """Distinct receiver types and distances, with how many surveys have each."""
    types = survey.groupBy(F.lit("type").alias("dimension"), F.col("type").alias("value")) \
        .agg(F.countDistinct("survey_id").alias("surveys"))
    dists = survey.groupBy(F.lit("distance").alias("dimension"), F.col("distance").cast("string").alias("value")) \
        .agg(F.countDistinct("survey_id").alias("surveys"))
    return types.unionByName(dists)


def filter_sightings(scans: DataFrame, target: str = "Tag-") -> DataFrame:
    """Sightings whose advertised name is present and contains ``target``."""
    name = F.col("name")
    return scans.where(name.isNotNull() & (name != "") & name.contains(target))


def first_readings(sightings: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` sightings per capture and distance by time, address, RSSI.

    The limit is a literal, so Spark keeps only the top rows of each group
    before the shuffle.
    """
    w = Window.partitionBy("capture_id", "distance").orderBy("scanned_at", "address", "rssi")
    ranked = sightings.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n)


def capture_to_survey(readings: DataFrame, receiver: str = "capture") -> DataFrame:
    """Kept sightings in the survey layout under one receiver label."""
    return readings.select(F.col("capture_id").alias("survey_id"), "distance", "rssi",
                           F.col("scanned_at").alias("timestamp"), F.lit(receiver).alias("type"))
