"""Series order and chunking shared by the recording operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bruisewatch.functions.timecols import time_chunk
from bruisewatch.schemas import CHANNELS

# A recording is ordered by arrival time, then counter. The channels follow as
# tie-breakers so that rows tied on time and counter still get one fixed order
# in every evaluation of a plan (exact repeats stay interchangeable).
RECORDING_ORDER = ["_time", "packet_id", *CHANNELS]
# Width of the chunks that split one long series across tasks: ten minutes.
CHUNK_US = 600_000_000


def add_time_chunk(df: DataFrame, time_col: str = "_time", chunk_us: int = CHUNK_US,
                   name: str = "_chunk") -> DataFrame:
    """Add the chunk column used by the order helpers."""
    return df.withColumn(name, time_chunk(time_col, chunk_us))

