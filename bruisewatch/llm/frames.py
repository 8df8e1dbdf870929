"""Helpers to run numpy work over the rows of a DataFrame, one bounded block at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bruisewatch.llm.text_arrays import blocks


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of the frame has it."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_text_result(frame: DataFrame, text: str, output: str, fields: T.StructType,
                     compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """Adds a struct column that ``compute`` derives from each text.

    ``compute`` gets the texts of a block of rows and returns an array for each field.
    ``keep`` names the columns to return beside it; all by default.
    """
    keep = frame.columns if keep is None else keep
    schema = T.StructType([frame.schema[c] for c in keep] + [T.StructField(output, fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text):
                made = pa.StructArray.from_arrays(compute(block.column(text)), names=fields.names)
                yield pa.RecordBatch.from_arrays([*(block.column(c) for c in keep), made], names=[*keep, output])

    return frame.mapInArrow(run, schema)


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once for each row however often the body uses it."""
    return F.transform(F.array(value), body)[0]
