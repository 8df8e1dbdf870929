"""The time-series point store: retrieval, long and wide forms, merges.

Points are wide rows (measurement, two tags, time, counter and ten fields).
The store is Parquet partitioned by measurement and date, sorted by device
and time within files, so a time-range query prunes partitions and row
groups. A merge writes the partitions that it changes as a new version beside the
old ones and leaves all other files alone. The long form, one record per field, is an
``unpivot`` view.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from bruisewatch.schemas import POINT_FIELDS, POINT_IDENTITY, POINTS, SHORT_TO_LONG

LONG_FIELDS = ["packet_id", *POINT_FIELDS]
TAGS = ["measurement", "address", "production_line"]


def time_range(points: DataFrame, lookback: dt.timedelta, now: dt.datetime,
               time_col: str = "_time", date_col: str | None = None) -> DataFrame:
    """Points with ``now - lookback <= time < now``.

    With ``date_col`` (a store's date partition) the same bounds are applied
    to it too, so partition pruning skips whole days.
    """
    start = now - lookback
    t = F.col(time_col)
    first, end = (F.lit(x.isoformat(sep=" ")).cast("timestamp_ntz") for x in (start, now))  # as text: no zone shifts them
    out = points.where((t >= first) & (t < end))
    if date_col:
        d = F.col(date_col)
        out = out.where((d >= F.lit(start.date())) & (d <= F.lit(now.date())))
    return out


def filter_series(points: DataFrame, measurement: str, **tags: str) -> DataFrame:
    """Points of one measurement whose tags equal the given values (AND)."""
    cond = F.col("measurement") == F.lit(measurement)
    for name, value in tags.items():
        cond = cond & (F.col(name) == F.lit(value))
    return points.where(cond)


def canonical_names(df: DataFrame) -> DataFrame:
    """Rename short field names (g_x, a_x, q_x...) to the long channel names."""
    return df.withColumnsRenamed({k: v for k, v in SHORT_TO_LONG.items() if k in df.columns})


def without_rewrites(points: DataFrame) -> DataFrame:
    """One row for each device, time and counter: a point that was written again is no new reading."""
    key = ["address", "_time", "packet_id"]
    rest = [c for c in points.columns if c not in key]
    return points.groupBy(*key).agg(F.max(F.struct(*rest)).alias("_p")).select(*key, "_p.*")


def to_long(points: DataFrame, fields: Sequence[str] = LONG_FIELDS) -> DataFrame:
    """One ``(_field, _value)`` record per point and field, values as doubles."""
    casted = points.select(*POINT_IDENTITY, *[F.col(f).cast("double").alias(f) for f in fields])
    return casted.unpivot(POINT_IDENTITY, list(fields), "_field", "_value")


def filter_fields(long: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Long records whose field is one of ``fields``."""
    return long.where(F.col("_field").isin(list(fields)))


def to_wide(long: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Pivot long records back to one column per field.

    Identical records count once. Returns ``(wide, conflicts)``: identities
    with two different values for one field are left out of ``wide`` and
    listed in ``conflicts`` with the field and how many values it has.
    """
    distinct = long.select(*POINT_IDENTITY, "_field", "_value").distinct()
    per_field = distinct.groupBy(*POINT_IDENTITY, "_field").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_value").alias("_v"))
    conflicts = per_field.where(F.col("_n") > 1).select(*POINT_IDENTITY, "_field", F.col("_n").alias("values"))
    wide = (per_field.groupBy(*POINT_IDENTITY).pivot("_field", list(fields))
            .agg(F.max("_n").alias("n"), F.first("_v").alias("v")))
    bad = None
    for f in fields:
        c = F.coalesce(F.col(f"{f}_n"), F.lit(0)) > 1
        bad = c if bad is None else bad | c
    wide = wide.where(~bad).select(*POINT_IDENTITY, *[F.col(f"{f}_v").alias(f) for f in fields])
    return wide, conflicts


def split_conflicts(points: DataFrame, value_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats and separate identities whose rows still differ.

    Returns ``(unique, conflicts)``: one row per identity with a single
    distinct value set, and every distinct row of the other identities.
    """
    distinct = points.select(*POINT_IDENTITY, *value_cols).distinct()
    w = Window.partitionBy(*POINT_IDENTITY)
    counted = distinct.withColumn("_n", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_n") == 1).drop("_n"), counted.where(F.col("_n") > 1).drop("_n")


def upsert(store: DataFrame, new_points: DataFrame, order: str = "arrival_seq") -> DataFrame:
    """Merge new points into the store: one row per identity, the newest new point winning.

    Identities only in the store keep one of their stored rows. Null tags
    compare equal. The merge is an aggregate, so repeated identities are
    combined partially before the shuffle.
    """
    cols = ["packet_id", *POINT_FIELDS]
    old = store.select(*POINT_IDENTITY, *cols, F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_seq"))
    new = new_points.select(*POINT_IDENTITY, *cols, F.lit(1).alias("_src"), F.col(order).alias("_seq"))
    rank = F.struct("_src", "_seq", *cols)
    return _winners(old.unionByName(new), rank)


def _winners(points: DataFrame, rank: Column) -> DataFrame:
    """The point of each identity that ranks highest."""
    cols = ["packet_id", *POINT_FIELDS]
    best = points.groupBy(*POINT_IDENTITY).agg(F.max_by(F.struct(*cols), rank).alias("_p"))
    return best.select(*POINT_IDENTITY, *[F.col("_p")[c].alias(c) for c in cols])


def write_points(points: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write points partitioned by measurement and date, sorted by device and time in each file.

    Ranges of about equal size go to the tasks, so a large day is spread over several.
    """
    order = ["measurement", "date", "address", "_time"]
    with_date = points.withColumn("date", F.to_date("_time"))
    (with_date.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.mode(mode).partitionBy("measurement", "date").parquet(path))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Scan a point store; ``measurement`` and ``date`` come from the folders."""
    schema = StructType([*POINTS.fields, StructField("date", DateType(), True)])
    return spark.read.schema(schema).parquet(path)


# ---- a store that points are merged into ----------------------------------------

STORE = StructType([*[f for f in POINTS.fields if f.name != "measurement"], POINTS["measurement"], StructField("date", DateType())])
_PARTITION = re.compile(r"^(.*/version=(\d+)/measurement=([^/]*)/date=([^/]*))/[^/]*$")


def create_store(points: DataFrame, path: str) -> None:
    """Write a new store with one point for each identity, as :func:`merge_points` expects it."""
    cols = ["packet_id", *POINT_FIELDS]
    write_points(_winners(points, F.struct(*cols)), f"{path}/version=0")


def _newest(spark: SparkSession, path: str) -> dict[tuple[str, str], tuple[int, str]]:
    """The newest version and folder of each partition (measurement, date), from the list of files alone."""
    found: dict[tuple[str, str], tuple[int, str]] = {}
    for file in spark.read.schema(POINTS).parquet(path).inputFiles():
        place = _PARTITION.match(unquote(file))
        if place:
            folder, version, measurement, date = place.groups()
            key = unquote(measurement), date
            found[key] = max(found.get(key, (-1, "")), (int(version), folder))
    return found


def _read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORE)
    return spark.read.schema(STORE).option("basePath", path).parquet(*sorted(folders))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Scan the newest version of every partition; filters on ``measurement`` and ``date`` skip folders."""
    return _read_folders(spark, path, [folder for _, folder in _newest(spark, path).values()])


def merge_points(spark: SparkSession, path: str, new_points: DataFrame, order: str = "arrival_seq") -> int:
    """Merge new points into a store, the newest write winning, and return how many partitions changed.

    Only partitions in which a point is added or altered are written again, as a new version;
    merging the same points once more writes nothing. Old versions stay until their owner removes
    them. One merge runs at a time. ``new_points`` is read several times and should be a scan.
    """
    cols = [*POINT_IDENTITY, "packet_id", *POINT_FIELDS]
    place = ["measurement", "date"]
    newest = _newest(spark, path)
    latest = _winners(new_points, F.struct(F.col(order), "packet_id", *POINT_FIELDS))

    def places(points: DataFrame) -> list[tuple[str, str]]:
        rows = points.select("measurement", F.to_date("_time").cast("string").alias("date")).distinct().collect()
        return [tuple(row) for row in rows]

    def stored(where: list[tuple[str, str]]) -> DataFrame:
        return _read_folders(spark, path, [newest[k][1] for k in where if k in newest])

    changed = places(latest.exceptAll(stored(places(latest)).select(*cols)))
    if changed:
        here = spark.createDataFrame(changed, "measurement string, date string").withColumn("date", F.col("date").cast("date"))
        arriving = new_points.withColumn("date", F.to_date("_time")).join(here, place, "left_semi")
        version = 1 + max((v for v, _ in newest.values()), default=-1)
        write_points(upsert(stored(changed), arriving, order), f"{path}/version={version}")
    return len(changed)
