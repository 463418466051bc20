"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["reading_records", "alert_rules", "alert_records", "sensor_samples"]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in rec) for rec in df[columns].itertuples(index=False)]
    return sorted(out, key=_sort_key)


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark result with timestamps as naive UTC, whatever the session zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    stamps = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    out = df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in df.columns]).toPandas()
    epoch = datetime.datetime(1970, 1, 1)
    for c in stamps:
        out[c] = [
            None if pd.isna(x) else epoch + datetime.timedelta(microseconds=int(x)) for x in out[c]
        ]
    return out


def assert_same(spark_df, sql: str, tables_dir: str, columns: list[str] | None = None) -> int:
    """Assert that the Spark DataFrame and the DuckDB SQL return the same rows."""
    left = spark_frame(spark_df)
    right = duckdb_frame(sql, tables_dir)
    columns = columns or list(left.columns)
    a, b = rows(left, columns), rows(right, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark  {x}\n duckdb {y}"
    return len(a)
