"""Row normalisation for comparing Spark results with DuckDB results."""

import datetime as dt
import math

import pandas as pd


def norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = v.replace(tzinfo=None)
        if v.hour == v.minute == v.second == 0:
            return v.date().isoformat()
        return v.isoformat()[:19]
    if isinstance(v, dt.date):
        return v.isoformat()
    if not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v):
        return None
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows(pdf: pd.DataFrame):
    return [tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)]


def same_rows(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, ordered: bool = False) -> bool:
    a, b = rows(spark_pdf), rows(sql_pdf)
    if ordered:
        return a == b
    return sorted(a, key=repr) == sorted(b, key=repr)
