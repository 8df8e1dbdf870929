"""Line zones: split each recording where its acceleration level changes.

A fruit passes zones of a grading line (belt, drop, brushes...) that each have
their own vibration level. The sliding-window change-point method compares
the mean acceleration magnitude of the ``width / 2`` rows before a candidate
position with the mean of the ``width / 2`` rows from it on; peaks of that
discrepancy are the zone borders. Everything here is a join or a bounded
aggregate over positions, so a long recording is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bruisewatch.functions.motion import accel_magnitude_g
from bruisewatch.operators.ordered import running_sums
from bruisewatch.operators.recording_order import CHUNK_US, RECORDING_ORDER, add_time_chunk
from bruisewatch.schemas import ACCEL

# Scores are compared after rounding to this many decimals, so that the last
# bit of a floating-point sum cannot move a peak.
SCORE_DECIMALS = 9
# Candidates whose neighbourhoods one task looks at together.
CANDIDATES = 20_000


def positioned_magnitudes(recordings: DataFrame, keys: Sequence[str] = ("recording_id",),
                          chunk_us: int = CHUNK_US) -> DataFrame:
    """Rows with all acceleration axes present, numbered ``pos`` from 0 per series.

    Adds ``m`` (magnitude in g) and ``_msum``, the running sum of ``m`` as a
    decimal so differences of long prefix sums stay exact.
    """
    keys = list(keys)
    valid = recordings.where(F.col(ACCEL[0]).isNotNull() & F.col(ACCEL[1]).isNotNull()
                             & F.col(ACCEL[2]).isNotNull())
    valid = valid.withColumn("m", accel_magnitude_g())
    valid = add_time_chunk(valid, chunk_us=chunk_us)
    out = running_sums(valid, keys, RECORDING_ORDER, "_chunk",
                       {"_rows": F.lit(1), "_msum": F.col("m").cast("decimal(38,18)")})
    return out.withColumn("pos", (F.col("_rows") - 1).cast("int")).drop("_rows")


def change_scores(positioned: DataFrame, keys: Sequence[str] = ("recording_id",),
                  width: int = 100, jump: int = 5) -> DataFrame:
    """Sliding two-window discrepancy at every ``jump``-th position.

    Candidates are positions ``k`` with ``k % jump == 0`` and ``h <= k < n - h``
    (``h = width / 2``). The score is ``(h / 2) * (mean m[k-h, k) - mean m[k, k+h))^2``,
    the L2 cost drop of splitting the window at ``k``. Input comes from
    :func:`positioned_magnitudes`.
    """
    keys = list(keys)
    h = width // 2
    pos, side, total = F.col("pos"), F.col("_use.side"), F.col("_before")
    # The sum of m before a position serves three candidates: there, h later and h earlier.
    uses = F.array(*[F.struct((pos + shift).alias("pos"), F.lit(shift).alias("side")) for shift in (h, 0, -h)])
    sums = (positioned.select(*keys, (F.col("_msum") - F.col("m").cast("decimal(38,18)")).alias("_before"),
                              F.explode(uses).alias("_use"))
            .where((F.col("_use.pos") % jump == 0) & (F.col("_use.pos") >= h))
            .groupBy(*keys, F.col("_use.pos").cast("int").alias("pos"))
            .agg(F.max(F.when(side == h, total)).alias("_lo"), F.max(F.when(side == 0, total)).alias("_at"),
                 F.max(F.when(side == -h, total)).alias("_hi")))
    diff = (F.lit(2) * F.col("_at") - F.col("_lo") - F.col("_hi")).cast("double") / F.lit(float(h))
    return sums.dropna(subset=["_lo", "_at", "_hi"]).select(*keys, "pos", (F.lit(h / 2.0) * diff * diff).alias("score"))


def change_points(scores: DataFrame, keys: Sequence[str] = ("recording_id",),
                  n_breaks: int = 5, width: int = 100, jump: int = 5) -> DataFrame:
    """The ``n_breaks`` strongest peaks of the scores of each series.

    A candidate is a peak when its rounded score is strictly above those of the
    ``width / (2 jump)`` candidates on each side, the list wrapping round its
    ends. Peaks are ranked by rounded score, ties to the later position.
    """
    keys = list(keys)
    h = width // 2
    k0 = -(-h // jump) * jump
    order = width // (2 * jump)
    cand = scores.withColumns({"_idx": ((F.col("pos") - k0) / jump).cast("long"),
                               "_rs": F.round("score", SCORE_DECIMALS)})
    sizes = cand.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    # Near the ends of the list a score also stands beyond the other end; and every part
    # of a long list gets the scores just outside it too.
    turns = F.ceil(F.lit(order) / F.col("_c"))
    place = F.col("_place")
    parts = F.array_distinct(F.array(*[F.floor((place + o) / CANDIDATES) for o in (-order, 0, order)]))
    placed = (cand.join(sizes, keys).withColumn("_turn", F.explode(F.sequence(-turns, turns)))
              .withColumn("_place", F.col("_idx") + F.col("_turn") * F.col("_c"))
              .where((place >= -order) & (place < F.col("_c") + order))
              .withColumn("_part", F.explode(parts)))
    along = Window.partitionBy(*keys, "_part").orderBy("_place")
    around = F.greatest(F.max("_rs").over(along.rangeBetween(-order, -1)), F.max("_rs").over(along.rangeBetween(1, order)))
    peaks = placed.withColumn("_around", around).where(
        (F.col("_turn") == 0) & (F.col("_part") == F.floor(place / CANDIDATES)) & (F.col("_rs") > F.col("_around")))
    w = Window.partitionBy(*keys).orderBy(F.col("_rs").desc(), F.col("pos").desc())
    ranked = peaks.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n_breaks)
    return ranked.select(*keys, F.col("rank").cast("int"), F.col("pos").cast("int"), "score")


def assign_zones(positioned: DataFrame, breaks: DataFrame,
                 keys: Sequence[str] = ("recording_id",)) -> DataFrame:
    """Zone of each row: how many breakpoints lie at or before its position."""
    keys = list(keys)
    per_series = breaks.groupBy(*keys).agg(F.collect_list("pos").alias("_breaks"))
    joined = positioned.join(per_series, keys, "left")
    zone = F.when(F.col("_breaks").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("_breaks", lambda b: b <= F.col("pos"))))
    return joined.withColumn("zone", zone.cast("int")).drop("_breaks")
