"""Row-for-row comparison of a Spark result with a reference result set.

Holds each job against its reference SQL run in DuckDB.
"""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"  # a value of its own, not a missing one
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


#: Names of column types, by what they hold; widths of whole numbers differ between the engines.
KINDS = {
    "whole number": {"tinyint", "smallint", "int", "bigint", "integer", "hugeint"},
    "real number": {"double"},
    "text": {"string", "varchar"},
    "bytes": {"binary", "blob"},
    "wall-clock time": {"timestamp_ntz", "timestamp"},
}


def kinds(columns) -> list:
    """(name, kind of type) of each column; ``columns`` holds names and type names."""
    def kind(t: str) -> str:
        if t.startswith("array<") or t.endswith("[]"):
            return f"list of {kind(t.removeprefix('array<').removesuffix('>').removesuffix('[]'))}"
        return next((k for k, names in KINDS.items() if t in names), t)

    return [(name, kind(str(t).lower())) for name, t in columns]


def normalized_rows(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same_rows(spark_rows, reference_rows, rel: float = 1e-6) -> tuple:
    """(equal, message): compares two row multisets, doubles to a relative tolerance."""
    a, b = normalized_rows(spark_rows), normalized_rows(reference_rows)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row {i}: widths differ {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i}: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-6):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, "ok"
