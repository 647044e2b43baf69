"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

from pyspark.sql import Row

INPUT_TABLES = ["points", "rail_lines", "stations", "point_edits", "facility_requests", "milestone_requests"]


def norm(value):
    """A hashable, engine-neutral form: maps and structs become sorted items, floats 9 digits."""
    if isinstance(value, Row):
        value = value.asDict(recursive=False)
    if isinstance(value, dict):
        return tuple(sorted((str(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = [d[0] for d in rel.description]
    index = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in index) for row in rel.fetchall())


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in INPUT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def assert_same_rows(expected: Counter, actual: Counter, label: str) -> None:
    if expected == actual:
        return
    missing = list((expected - actual).items())[:5]
    extra = list((actual - expected).items())[:5]
    raise AssertionError(f"{label}: {sum((expected - actual).values())} rows missing, "
                         f"{sum((actual - expected).values())} unexpected\nmissing: {missing}\nextra: {extra}")
