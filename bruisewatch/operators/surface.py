"""Contact patch: the sphere triangles around the direction of the hardest hit.

The fruit is drawn as a unit sphere meshed on a regular grid of polar angle
``pi i / (R - 1)`` and azimuth ``2 pi j / (R - 1)``. Cell ``(i, j)`` holds
triangles ``2 (i (R - 1) + j)`` and the next id, and both take the distance
from the sample's direction to the cell's ``(i, j)`` corner.

Each sample is measured against the whole mesh, a few samples at a time, so
that a task needs the same memory for any number of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bruisewatch.functions.motion import CRITICAL_G, accel_magnitude_g, norm3
from bruisewatch.functions.timecols import epoch_micros
from bruisewatch.schemas import ACCEL

DISTANCE_DECIMALS = 9
# Samples whose distances to every cell a task holds at once.
SAMPLES_AT_ONCE = 128


def sphere_mesh(spark: SparkSession, resolution: int = 60) -> DataFrame:
    """One row per mesh cell: row ``i``, column ``j``, first triangle id and corner."""
    r1 = resolution - 1
    cells = spark.range(r1 * r1).select(
        (F.col("id") / r1).cast("int").alias("i"), (F.col("id") % r1).cast("int").alias("j"))
    theta = F.lit(math.pi) * F.col("i") / F.lit(float(r1))
    phi = F.lit(2 * math.pi) * F.col("j") / F.lit(float(r1))
    return cells.select("i", "j", (F.lit(2) * (F.col("i") * r1 + F.col("j"))).cast("int").alias("tri"),
                        (F.sin(theta) * F.cos(phi)).alias("vx"), (F.sin(theta) * F.sin(phi)).alias("vy"),
                        F.cos(theta).alias("vz"))


def hardest_samples(recordings: DataFrame, keys=("recording_id",), critical: float = CRITICAL_G,
                    patch_scale: int = 1000) -> DataFrame:
    """Per series, the reading of largest magnitude (earliest on ties), its
    unit direction and patch size ``floor(severity * patch_scale)``."""
    keys = list(keys)
    valid = recordings.where(F.col(ACCEL[0]).isNotNull() & F.col(ACCEL[1]).isNotNull()
                             & F.col(ACCEL[2]).isNotNull()).withColumn("_g", accel_magnitude_g())
    # Whole readings can only be compared in sorted order, so all but those of the greatest magnitude go first.
    top = valid.groupBy(*[F.col(k).alias(f"_top_{k}") for k in keys]).agg(F.max("_g").alias("_top"))
    same = [F.col(k).eqNullSafe(F.col(f"_top_{k}")) for k in keys]
    valid = valid.join(F.broadcast(top), [*same, F.col("_g") == F.col("_top")], "left_semi")
    rank = F.struct(accel_magnitude_g().alias("m"), (-epoch_micros("_time")).alias("t"),
                    (-F.col("packet_id")).alias("p"))
    best = valid.groupBy(*keys).agg(F.max_by(F.struct(*ACCEL, accel_magnitude_g().alias("m")), rank)
                                    .alias("s"))
    n = norm3(*[F.col("s")[a] for a in ACCEL])
    d = [F.when(n == 0, F.lit(0.0)).otherwise(F.col("s")[a] / n) for a in ACCEL]
    severity = F.least(F.col("s")["m"], F.lit(critical)) / F.lit(critical)
    return best.select(*keys, d[0].alias("dx"), d[1].alias("dy"), d[2].alias("dz"),
                       F.floor(severity * F.lit(patch_scale)).cast("int").alias("size"))


def contact_patch(samples: DataFrame, mesh: DataFrame, keys=("recording_id",)) -> DataFrame:
    """The ``size`` triangles nearest each sample's direction, ties to the lower id."""
    keys = list(keys)
    cells = np.array(mesh.orderBy("tri").select("tri", "vx", "vy", "vz").collect()).T
    triangle, corners = cells[0].astype(np.int32), cells[1:]
    schema = T.StructType([*(samples.schema[k] for k in keys), T.StructField("rank", T.IntegerType()),
                           T.StructField("triangle_id", T.IntegerType()), T.StructField("distance", T.DoubleType())])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SAMPLES_AT_ONCE):
                block = batch.slice(at, SAMPLES_AT_ONCE)
                x, y, z = (block.column(c).to_numpy(zero_copy_only=False)[:, None] - v for c, v in zip(("dx", "dy", "dz"), corners, strict=True))
                distance = np.round(np.sqrt(x * x + y * y + z * z), DISTANCE_DECIMALS)
                size = np.minimum(block.column("size").to_numpy(), 2 * len(triangle))
                sample = np.repeat(np.arange(len(size)), size)
                rank = np.arange(len(sample)) - np.repeat(np.cumsum(size) - size, size)
                cell = np.argsort(distance, axis=1, kind="stable")[sample, rank // 2]
                yield pa.RecordBatch.from_arrays([
                    *(block.column(k).take(pa.array(sample)) for k in keys), pa.array(rank + 1, pa.int32()),
                    pa.array(triangle[cell] + rank % 2, pa.int32()), pa.array(distance[sample, cell])], names=schema.names)

    # A sample is a short row with much work, so its number of partitions isn't left to their size.
    spread = samples.where(F.col("size") > 0).repartition(samples.sparkSession.sparkContext.defaultParallelism, *keys)
    return spread.select(*keys, "dx", "dy", "dz", "size").mapInArrow(nearest, schema)
