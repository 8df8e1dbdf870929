"""Order-dependent building blocks that never put a whole series in one task.

A series (one device's packets, one recording, one power run) can be long,
and a single series may hold a large share of all rows. Windows partitioned
only by the series key would then run that share in one task. Every helper
here splits a series into chunks -- a column that never decreases along the
series order, such as an hour of its clock -- runs the row-level window per
(series, chunk), and passes what crosses a chunk boundary through a small
per-chunk table (one row per series and chunk) that is joined back.

Callers give a total order: ties in ``order`` must be exact repeats, or the
result for the tied rows is whichever order Spark picks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_UNB = Window.unboundedPreceding
_CUR = Window.currentRow


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _with_part(df: DataFrame, part: Sequence[str]) -> DataFrame:
    """Add ``_part``, a series' chunk as one value.

    It is never null, even where a key is, so the window over it and the join back
    on it both use one shuffle of the rows.
    """
    return df.withColumn("_part", F.struct(*_cols(part)))


def _join_back(local: DataFrame, small: DataFrame) -> DataFrame:
    """Join a per-chunk table back onto the rows; null keys match each other."""
    return local.join(small, "_part").drop("_part")


def _chunks(keys: Sequence[str], chunk: str, falling: bool = False) -> WindowSpec:
    """The chunks of a series in their order, over a table with a row for each ``_part``."""
    at = F.col("_part")[chunk]
    return Window.partitionBy(*[F.col("_part")[k] for k in keys]).orderBy(at.desc() if falling else at)


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
                 sums: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums of expressions along each series.

    ``sums`` maps an output name to an expression; each output holds the sum
    of that expression over the series' rows up to and including this row, nulls
    counting as 0.
    Use ``F.lit(1)`` to number rows.
    """
    df = _with_part(df, [*keys, chunk])
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(_UNB, _CUR)
    local = df.withColumns({f"_rs_{n}": F.sum(e).over(w) for n, e in sums.items()})
    totals = df.groupBy("_part").agg(*[F.sum(e).alias(f"_t_{n}") for n, e in sums.items()])
    cw = _chunks(keys, chunk).rowsBetween(_UNB, -1)
    offsets = totals.select("_part", *[F.sum(f"_t_{n}").over(cw).alias(f"_o_{n}") for n in sums])
    out = _join_back(local, offsets)
    out = out.withColumns({n: F.coalesce(F.col(f"_rs_{n}"), F.lit(0)) + F.coalesce(F.col(f"_o_{n}"), F.lit(0))
                           for n in sums})
    return out.drop(*[f"_rs_{n}" for n in sums], *[f"_o_{n}" for n in sums])


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
                   pos: str = "pos") -> DataFrame:
    """Add the 0-based row number of each row within its series."""
    out = running_sums(df, keys, order, chunk, {"_rows": F.lit(1)})
    return out.withColumn(pos, (F.col("_rows") - 1).cast("long")).drop("_rows")


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
                   cols: Sequence[str], direction: str = "previous",
                   name: str = "_nb") -> DataFrame:
    """Add a struct of the order and ``cols`` of the previous (or next) row.

    The struct is null on the first (last) row of a series. Order columns must
    sort ascending.
    """
    df = _with_part(df, [*keys, chunk])
    packed = F.struct(*_cols(order), *_cols(cols))
    w = Window.partitionBy("_part").orderBy(*order)
    if direction == "previous":
        local = df.withColumn(name, F.lag(packed).over(w))
        edge = F.max(packed)
        shift = F.lag
    elif direction == "next":
        local = df.withColumn(name, F.lead(packed).over(w))
        edge = F.min(packed)
        shift = F.lead
    else:
        raise ValueError("direction is 'previous' or 'next'")
    edges = df.groupBy("_part").agg(edge.alias("_edge"))
    carried = edges.select("_part", shift("_edge").over(_chunks(keys, chunk)).alias("_carry"))
    out = _join_back(local, carried)
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_carry")


def with_last_valid(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
                    cols: Sequence[str], direction: str = "forward",
                    prefix: str = "_lv_") -> DataFrame:
    """Carry non-null values along each series.

    For each column ``c`` adds ``prefix + c``: a struct of the order columns and
    ``v``, taken from the last row at or before this one where ``c`` is not
    null (``forward``), or the first at or after it (``backward``). Null when
    there is none. Order columns must sort ascending.
    """
    df = _with_part(df, [*keys, chunk])
    packs = {c: F.when(F.col(c).isNotNull(), F.struct(*_cols(order), F.col(c).alias("v")))
             for c in cols}
    if direction == "forward":
        w = Window.partitionBy("_part").orderBy(*order).rowsBetween(_UNB, _CUR)
        edge_fn = F.max
        cw = _chunks(keys, chunk).rowsBetween(_UNB, -1)
    elif direction == "backward":
        w = Window.partitionBy("_part").orderBy(*[F.col(o).desc() for o in order]).rowsBetween(_UNB, _CUR)
        edge_fn = F.min
        cw = _chunks(keys, chunk, falling=True).rowsBetween(_UNB, -1)
    else:
        raise ValueError("direction is 'forward' or 'backward'")
    local = df.withColumns({f"{prefix}{c}": F.last(p, ignorenulls=True).over(w)
                            for c, p in packs.items()})
    edges = df.groupBy("_part").agg(*[edge_fn(p).alias(f"_e_{c}") for c, p in packs.items()])
    carried = edges.select("_part", *[F.last(f"_e_{c}", ignorenulls=True).over(cw).alias(f"_k_{c}")
                                      for c in cols])
    out = _join_back(local, carried)
    out = out.withColumns({f"{prefix}{c}": F.coalesce(F.col(f"{prefix}{c}"), F.col(f"_k_{c}"))
                           for c in cols})
    return out.drop(*[f"_k_{c}" for c in cols])


def with_surroundings(df: DataFrame, keys: Sequence[str], order_col: str, chunk: str,
                      cols: Sequence[str], next_name: str = "_next") -> DataFrame:
    """One pass giving, per row, the nearest non-null values around it.

    ``order_col`` must be unique within a series. For each column ``c`` adds
    ``_before_c`` and ``_after_c``: structs ``(order_col, v)`` of the nearest
    row strictly before (after) this one where ``c`` is not null, or null.
    Also adds ``next_name``: the ``order_col`` value of the next row, or null.
    """
    df = _with_part(df, [*keys, chunk])
    o = F.col(order_col)
    packs = {c: F.when(F.col(c).isNotNull(), F.struct(o.alias("b"), F.col(c).alias("v")))
             for c in cols}
    asc = Window.partitionBy("_part").orderBy(o)
    before = asc.rowsBetween(_UNB, -1)
    after = Window.partitionBy("_part").orderBy(o.desc()).rowsBetween(_UNB, -1)
    local = df.withColumns({
        **{f"_before_{c}": F.last(p, ignorenulls=True).over(before) for c, p in packs.items()},
        **{f"_after_{c}": F.last(p, ignorenulls=True).over(after) for c, p in packs.items()},
        next_name: F.lead(o).over(asc),
    })
    edges = df.groupBy("_part").agg(
        F.min(o).alias("_first"),
        *[F.max(p).alias(f"_emax_{c}") for c, p in packs.items()],
        *[F.min(p).alias(f"_emin_{c}") for c, p in packs.items()])
    up, down = _chunks(keys, chunk), _chunks(keys, chunk, falling=True)
    carried = edges.select(
        "_part", F.lead("_first").over(up).alias("_knext"),
        *[F.last(f"_emax_{c}", ignorenulls=True).over(up.rowsBetween(_UNB, -1)).alias(f"_kb_{c}")
          for c in cols],
        *[F.last(f"_emin_{c}", ignorenulls=True).over(down.rowsBetween(_UNB, -1)).alias(f"_ka_{c}")
          for c in cols])
    out = _join_back(local, carried)
    out = out.withColumns({
        next_name: F.coalesce(F.col(next_name), F.col("_knext")),
        **{f"_before_{c}": F.coalesce(F.col(f"_before_{c}"), F.col(f"_kb_{c}")) for c in cols},
        **{f"_after_{c}": F.coalesce(F.col(f"_after_{c}"), F.col(f"_ka_{c}")) for c in cols},
    })
    return out.drop("_knext", *[f"_kb_{c}" for c in cols], *[f"_ka_{c}" for c in cols])
