"""CSV files: recordings, processed recordings, reports and their scans.

Exports use a header, no index column and microsecond times
(``yyyy-MM-dd HH:mm:ss.SSSSSS``; times on a whole second may lack the fraction), and scans always declare the schema, so a
write followed by a read gives back the same values.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bruisewatch.schemas import RECORDING_CSV

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": TIME_FORMAT, "nullValue": "",
               "emptyValue": "", "escapeQuotes": "true"}

# Headings of a power meter's export, and the name and type of each in the power log.
METER_COLUMNS = [("Reading", "reading", "double"), ("Value", "value", "double"), ("Date", "date", "string"),
                 ("Time", "time", "string"), ("Fractional Seconds", "fractional_seconds", "double")]
# Columns of a recording as users save it; the last one may be missing.
SAVED_RECORDING = StructType([*RECORDING_CSV.fields, StructField("action", StringType())])


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV files, optionally one folder per partition value."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan header CSV files with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_recordings(df: DataFrame, path: str, key: str = "recording_id") -> None:
    """One folder of CSV files per recording, named by its id; columns in file order."""
    cols = [f.name for f in RECORDING_CSV.fields]
    write_csv(df.select(key, *cols).repartition(key), path, partition_by=[key])


def read_recordings(spark: SparkSession, path: str, key: str = "recording_id",
                    schema: StructType = RECORDING_CSV) -> DataFrame:
    """Scan recording CSVs; the recording id comes from each file's path."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS, recursiveFileLookup="true").csv(path)
    ident = F.regexp_extract(F.col("_metadata.file_path"), f"{key}=(-?[0-9]+)", 1)
    return df.select(ident.cast("long").alias(key), *schema.fieldNames())


def _path_part(back: int) -> Column:
    """A part of the path of the file that a row comes from, as written; the last one is 1."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.element_at(F.split(path, "/"), -back)


def file_name() -> Column:
    """The name of the file that a row comes from, without its ending ``.csv``."""
    return F.regexp_extract(_path_part(1), r"^(.*?)(\.csv)?$", 1)


def folder_name() -> Column:
    """The name of the folder that holds the file that a row comes from."""
    return _path_part(2)


def read_recording_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of recording CSVs, each reading with the ``folder`` and ``file`` it comes from.

    Any file name will do, but for names that Spark takes for hidden (they begin with a dot or an
    underscore). Files with and without a last column ``action`` are read in one scan.
    """
    df = spark.read.schema(SAVED_RECORDING).options(**CSV_OPTIONS, recursiveFileLookup="true").csv(path)
    return df.select(folder_name().alias("folder"), file_name().alias("file"), *SAVED_RECORDING.fieldNames())


def read_curves(spark: SparkSession, path: str) -> DataFrame:
    """Scan material curves, a CSV each: ``curve_id`` (the file's name), ``knot``, ``deformation_mm`` and ``force_n``.

    A file has a header and two columns in this order; blanks before values and a comma
    at the end of a line are allowed. A knot's number is that of its line, from 0, so a curve keeps
    its order where the deformation falls. Lines without two numbers are left out.
    A curve is a few dozen lines and read as a whole.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    lines = F.filter(F.split("value", "\\R"), lambda line: F.trim(line) != "")
    rows = files.select(file_name().alias("curve_id"), F.posexplode(lines).alias("line", "text")).where("line > 0")
    values = F.split("text", ",")
    number = [F.trim(F.get(values, k)).try_cast("double").alias(name) for k, name in enumerate(["deformation_mm", "force_n"])]
    return rows.select("curve_id", (F.col("line") - 1).alias("knot"), *number).dropna()


def read_by_heading(spark: SparkSession, path: str, columns: Sequence[tuple[str, str, str]], *origin: Column) -> DataFrame:
    """Scan CSVs whose columns stand in a different order in each file.

    ``columns`` gives the heading, name and type of each wanted column; ``origin`` are columns made
    from the file's path. A file's header is its line with all these headings; files without one are
    left out. Values that don't read as their type are null. Headers, a line a file, are joined to
    the lines by path, so nothing is done file by file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("_path"), F.col("value").alias("_line"), *origin)
    headings = F.transform(F.split("_line", ","), lambda h: F.trim(F.btrim(h, F.lit('" \ufeff\r'))))
    wanted = [heading for heading, *_ in columns]
    headers = (lines.where(F.col("_line").contains(wanted[0])).select("_path", F.col("_line").alias("_header"), headings.alias("_headings"))
               .where(F.size(F.array_intersect("_headings", F.array(*map(F.lit, wanted)))) == len(set(wanted))))
    headers = headers.groupBy("_path").agg(F.first("_header").alias("_header"), F.first("_headings").alias("_headings"))
    width = headers.agg(F.max(F.size("_headings"))).first()[0] or 1
    names = [f"c{k}" for k in range(width)]
    cells = F.from_csv("_line", ", ".join(f"{n} string" for n in names),
                       {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"})
    rows = lines.join(headers, "_path").where((F.col("_line") != F.col("_header")) & (F.trim("_line") != "")).withColumn("_cells", cells)
    values = F.array(*[F.col(f"_cells.{n}") for n in names])
    kept = [c for c in lines.columns if not c.startswith("_")]
    return rows.select(*kept, *[F.get(values, F.array_position("_headings", F.lit(heading)).cast("int") - 1).try_cast(kind).alias(name)
                                for heading, name, kind in columns])


def read_power_exports(spark: SparkSession, path: str) -> DataFrame:
    """Scan power-meter exports as the columns of the power log, each reading with the ``folder`` and ``file`` it comes from."""
    return read_by_heading(spark, path, METER_COLUMNS, folder_name().alias("folder"), file_name().alias("file"))


def write_files(lines: DataFrame, path: str, order: Sequence[str]) -> int:
    """Write text files under names of their own and return how many lines they have without headers.

    ``lines`` has ``file`` (the path under ``path``), ``header`` and ``line``; the lines of a file follow
    ``order``. Tasks write whole files line by line, each under a hidden name first, so one that is tried again
    leaves no half or double file. ``path`` has to be in a store that every executor reaches.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        name = out = hidden = None
        count = 0

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(hidden, f"{root}/{name}")

        for batch in batches:
            for file, header, line in zip(*(batch.column(c).to_pylist() for c in ("file", "header", "line")), strict=True):
                if file != name:
                    finish()
                    name = file
                    folder = f"{root}/{file}".rpartition("/")[0]
                    store.create_dir(folder, recursive=True)
                    hidden = f"{folder}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(hidden)
                    out.write(f"{header}\n".encode())
                out.write(f"{line}\n".encode())
                count += 1
        finish()
        yield pa.RecordBatch.from_pydict({"lines": [count]})

    dealt = lines.repartition("file").sortWithinPartitions("file", *order).select("file", "header", "line")
    return dealt.mapInArrow(write, "lines long").agg(F.sum("lines")).first()[0] or 0


def write_csv_files(df: DataFrame, path: str, file: Column, columns: Sequence[str], order: Sequence[str]) -> int:
    """Write one header CSV for each value of ``file``, with these columns, and return the number of rows."""
    line = F.to_csv(F.struct(*columns), {k: v for k, v in CSV_OPTIONS.items() if k != "header"})
    return write_files(df.select(file.alias("file"), F.lit(",".join(columns)).alias("header"), line.alias("line"), *order), path, order)
