"""Row checks: DuckDB over the Parquet tables of a folder, multiset comparison."""

from __future__ import annotations

import math
import os


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with one view per Parquet table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for entry in sorted(os.listdir(data_dir)):
        path = os.path.join(data_dir, entry)
        name = entry[:-8] if entry.endswith(".parquet") else entry
        glob = path if entry.endswith(".parquet") and os.path.isfile(path) else os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{glob}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    return v


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-6):
    """Multiset equality with floats compared to a relative tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"

    def key(r):
        out = []
        for x in r:
            if x is None:
                out.append((0, 0, ""))
            elif isinstance(x, (bool, int)):
                out.append((1, int(x), ""))
            elif isinstance(x, float):
                out.append((2, 0.0 if math.isnan(x) else round(x, 4), ""))
            else:
                out.append((3, 0, str(_norm(x))))
        return tuple(out)

    g, w = sorted(got, key=key), sorted(want, key=key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                    continue
                if math.isnan(float(x)) or math.isnan(float(y)):
                    assert math.isnan(float(x)) and math.isnan(float(y)), (a, b)
                    continue
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert _norm(x) == _norm(y), (a, b)
