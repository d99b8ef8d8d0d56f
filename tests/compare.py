"""Row comparison between Spark results and reference SQL results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.replace(microsecond=v.microsecond // 1000 * 1000)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False, digits: int = 6):
    a, b = normalize(spark_rows, digits), normalize(sql_rows, digits)
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: widths differ: {x} vs {y}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=10 ** -digits), f"row {i} col {j}: {x} vs {y}"
            else:
                assert u == v, f"row {i} col {j}: {x} vs {y}"


def shuffled(df, metric: str) -> int:
    """Sum of a metric over the shuffles of a DataFrame that was collected; one that is used again counts once."""
    total, found = 0, [df._jdf.queryExecution().executedPlan()]
    while found:
        node = found.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            found.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            found.append(node.plan())
        elif kind != "ReusedExchangeExec":
            children = node.children()
            found += [children.apply(i) for i in range(children.size())]
            if kind == "ShuffleExchangeExec":
                total += node.metrics().apply(metric).value()
    return total
