"""Every job that SQL can state returns the values that its SQL gives in DuckDB."""

import duckdb
import pytest

from bruisewatch.plans import impact, ingest, points, power, radio
from bruisewatch.schemas import TABLES

JOBS = {name[:-4].lower(): (module, name) for module in (impact, ingest, points, power, radio)
        for name in dir(module) if name.endswith("_SQL") and not name.startswith("_")}


def _sorted(frame):
    """Rows in the order of their exact columns, then of the others."""
    exact = [c for c in frame.columns if frame[c].dtype.kind != "f"]
    rest = [c for c in frame.columns if c not in exact]
    order = frame.assign(**{c: frame[c].round(3) for c in rest}, **{c: frame[c].astype(str) for c in exact})
    return frame.loc[order.sort_values(exact + rest, kind="stable").index].reset_index(drop=True)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_its_sql(spark, small_dir, name):
    module, sql = JOBS[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'")
    want = con.execute(getattr(module, sql)).df()
    got = getattr(module, name)(spark, small_dir).toPandas()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got, want = _sorted(got), _sorted(want)
    for column in want.columns:
        a, b = got[column], want[column]
        assert (a.isna() == b.isna()).all(), column
        a, b = a[a.notna()], b[b.notna()]
        if b.dtype.kind in "fiu":
            assert a.astype(float).to_numpy() == pytest.approx(b.astype(float).to_numpy(), rel=1e-6, abs=2e-6), column
        elif b.dtype.kind == "M":
            assert (a.astype("datetime64[us]") == b.astype("datetime64[us]")).all(), column
        else:
            assert (a.astype(str) == b.astype(str)).all(), column
