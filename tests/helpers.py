"""Comparison helpers for tests: order-free row sets with rounded numbers."""

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def row_set(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def plan_nodes(df, name):
    """The steps called ``name`` in a frame's optimized plan, as text, each with the columns that it hands on."""
    found, waiting = [], [df._jdf.queryExecution().optimizedPlan()]
    while waiting:
        node = waiting.pop()
        if node.nodeName() == name:
            found.append((node.simpleString(1000), node.output().mkString(",")))
        children = node.children()
        waiting += [children.apply(i) for i in range(children.size())]
    return found
